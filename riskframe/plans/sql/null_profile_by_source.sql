SELECT dataset_source, feature, count(*) AS n_rows, count_if(value IS NULL) AS missing_count,
       100.0 * count_if(value IS NULL) / count(*) AS missing_pct
FROM feature_long GROUP BY dataset_source, feature
