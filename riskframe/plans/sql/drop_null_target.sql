SELECT dataset_source, count(*) AS rows_before, count(burnout_target) AS rows_after
FROM unified GROUP BY dataset_source
