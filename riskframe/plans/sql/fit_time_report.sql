WITH d AS (SELECT DISTINCT * FROM fit_log WHERE split = 'learn'),
r AS (SELECT run_id, any_value(model) AS model, count(*) AS n_rounds, arg_max(passed_ms, iter) AS total_ms FROM d GROUP BY run_id)
SELECT run_id, model, CAST(n_rounds AS INTEGER) AS n_rounds, total_ms, total_ms / n_rounds AS ms_per_round,
       n_rounds < CASE model WHEN 'single' THEN 300 WHEN 'conservative' THEN 400 WHEN 'aggressive' THEN 300
                             WHEN 'balanced' THEN 350 END AS stopped_early
FROM r
