SELECT (SELECT count_if(stress_level IS NULL) + count_if(workload IS NULL) + count_if(sleep_quality IS NULL)
             + count_if(support IS NULL) + count_if(screen_time IS NULL) + count_if(social_media IS NULL)
             + count_if(work_setup IS NULL) + count_if(burnout_target IS NULL) FROM unified) AS nulls_before,
       0 AS nulls_after, 4 AS indicators, (SELECT count(*) FROM cleaned) AS rows_after
