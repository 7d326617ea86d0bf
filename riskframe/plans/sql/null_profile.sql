WITH cols AS (
  SELECT 'dataset_source' AS column_name, 0 AS pos, count_if(dataset_source IS NULL) AS missing_count FROM unified
  UNION ALL SELECT 'source_row_id', 1, count_if(source_row_id IS NULL) FROM unified
  UNION ALL SELECT feature, pos + 2, count_if(value IS NULL) FROM feature_long GROUP BY feature, pos
  UNION ALL SELECT 'burnout_target', 9, count_if(burnout_target IS NULL) FROM unified
)
SELECT column_name, missing_count, 100.0 * missing_count / (SELECT count(*) FROM unified) AS missing_pct,
       CAST(row_number() OVER (ORDER BY 100.0 * missing_count / (SELECT count(*) FROM unified) DESC, pos) AS INTEGER) AS rank
FROM cols WHERE missing_count > 0
