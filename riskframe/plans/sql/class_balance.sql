SELECT burnout_target, count(*) AS n_rows, 100.0 * count(*) / (SELECT count(*) FROM cleaned) AS pct
FROM cleaned GROUP BY burnout_target
