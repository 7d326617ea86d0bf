SELECT dataset_source, source_row_id, COALESCE(screen_time * social_media, 0) AS digital_overload,
       COALESCE(workload * stress_level, 0) AS workload_stress
FROM cleaned
