-- One row per (unified row, feature) with the feature value.
SELECT u.*, f.feature,
       CASE f.feature WHEN 'stress_level' THEN stress_level WHEN 'workload' THEN workload
            WHEN 'sleep_quality' THEN sleep_quality WHEN 'support' THEN support
            WHEN 'screen_time' THEN screen_time WHEN 'social_media' THEN social_media
            ELSE work_setup END AS value,
       f.pos
FROM unified u, (VALUES ('stress_level', 0), ('workload', 1), ('sleep_quality', 2), ('support', 3),
                        ('screen_time', 4), ('social_media', 5), ('work_setup', 6)) AS f(feature, pos)
