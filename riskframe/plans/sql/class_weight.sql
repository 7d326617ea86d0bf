SELECT count_if(burnout_target = 0) AS n_neg, count_if(burnout_target = 1) AS n_pos,
       CASE WHEN count_if(burnout_target = 1) = 0 THEN NULL
            ELSE count_if(burnout_target = 0) / count_if(burnout_target = 1)::DOUBLE END AS weight
FROM cleaned
