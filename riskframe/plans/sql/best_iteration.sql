WITH d AS (SELECT DISTINCT * FROM fit_log),
b AS (SELECT run_id, split, any_value(model) AS model, count(*) AS n_rounds,
             arg_min(iter, (logloss, iter)) AS best_iter, min(logloss) AS best_logloss,
             max(iter) AS final_iter, arg_max(logloss, iter) AS final_logloss
      FROM d GROUP BY run_id, split)
SELECT run_id, split, model, CAST(n_rounds AS INTEGER) AS n_rounds, best_iter, best_logloss, final_iter, final_logloss FROM b
