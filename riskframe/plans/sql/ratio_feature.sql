SELECT dataset_source, source_row_id,
       CASE WHEN sleep_quality + 1 = 0 THEN NULL ELSE stress_level / (sleep_quality + 1) END AS stress_sleep_ratio
FROM cleaned
