SELECT feature, 100.0 * count_if(value IS NULL) / count(*) AS null_pct,
       100.0 * count_if(value IS NULL) / count(*) > 50 AS indicator,
       CASE WHEN 100.0 * count_if(value IS NULL) / count(*) > 50 THEN count_if(value IS NULL) ELSE 0 END AS flagged_rows
FROM feature_long GROUP BY feature
