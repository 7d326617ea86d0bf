-- Parsed profile request fields: a trimmed decimal inside the field's inclusive range, else NULL.
SELECT request_id, stress_level, workload, sleep_quality, support, screen_time, social_media, work_setup,
  list_filter([CASE WHEN stress_level IS NULL THEN 'stress_level' END, CASE WHEN workload IS NULL THEN 'workload' END,
   CASE WHEN sleep_quality IS NULL THEN 'sleep_quality' END, CASE WHEN support IS NULL THEN 'support' END,
   CASE WHEN screen_time IS NULL THEN 'screen_time' END, CASE WHEN social_media IS NULL THEN 'social_media' END,
   CASE WHEN work_setup IS NULL THEN 'work_setup' END], lambda x: x IS NOT NULL) AS violations,
  stress_level IS NOT NULL AND workload IS NOT NULL AND sleep_quality IS NOT NULL AND support IS NOT NULL
   AND screen_time IS NOT NULL AND social_media IS NOT NULL AND work_setup IS NOT NULL AS valid
FROM (SELECT request_id,
  (SELECT CASE WHEN v BETWEEN 0 AND 10 THEN v END FROM (SELECT CASE WHEN regexp_full_match(trim(r.stress_level, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.stress_level, E' \t\n\r\x0B\f') AS DOUBLE) END AS v)) AS stress_level,
  (SELECT CASE WHEN v BETWEEN 0 AND 10 THEN v END FROM (SELECT CASE WHEN regexp_full_match(trim(r.workload, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.workload, E' \t\n\r\x0B\f') AS DOUBLE) END AS v)) AS workload,
  (SELECT CASE WHEN v BETWEEN 0 AND 10 THEN v END FROM (SELECT CASE WHEN regexp_full_match(trim(r.sleep_quality, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.sleep_quality, E' \t\n\r\x0B\f') AS DOUBLE) END AS v)) AS sleep_quality,
  (SELECT CASE WHEN v BETWEEN 0 AND 10 THEN v END FROM (SELECT CASE WHEN regexp_full_match(trim(r.support, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.support, E' \t\n\r\x0B\f') AS DOUBLE) END AS v)) AS support,
  (SELECT CASE WHEN v BETWEEN 0 AND 24 THEN v END FROM (SELECT CASE WHEN regexp_full_match(trim(r.screen_time, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.screen_time, E' \t\n\r\x0B\f') AS DOUBLE) END AS v)) AS screen_time,
  (SELECT CASE WHEN v BETWEEN 0 AND 24 THEN v END FROM (SELECT CASE WHEN regexp_full_match(trim(r.social_media, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.social_media, E' \t\n\r\x0B\f') AS DOUBLE) END AS v)) AS social_media,
  (SELECT CASE WHEN v BETWEEN 0 AND 1 THEN v END FROM (SELECT CASE WHEN regexp_full_match(trim(r.work_setup, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.work_setup, E' \t\n\r\x0B\f') AS DOUBLE) END AS v)) AS work_setup
  FROM profile_requests r)
