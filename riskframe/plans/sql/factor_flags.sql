SELECT request_id,
  CASE WHEN len(f) = 0 THEN ['all_normal'] ELSE f END AS factors
FROM (SELECT request_id, list_filter([
    CASE WHEN stress_level >= 7 THEN 'stress_high' WHEN stress_level <= 3 THEN 'stress_good' END,
    CASE WHEN workload >= 8 THEN 'workload_heavy' WHEN workload <= 4 THEN 'workload_ok' END,
    CASE WHEN sleep_quality <= 4 THEN 'sleep_poor' WHEN sleep_quality >= 7 THEN 'sleep_good' END,
    CASE WHEN support <= 4 THEN 'support_limited' WHEN support >= 7 THEN 'support_strong' END,
    CASE WHEN screen_time >= 12 THEN 'screen_high' WHEN screen_time <= 6 THEN 'screen_ok' END,
    CASE WHEN social_media >= 4 THEN 'social_high' WHEN social_media <= 2 THEN 'social_ok' END], lambda x: x IS NOT NULL) AS f
  FROM checked WHERE valid)
