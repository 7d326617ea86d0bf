WITH c AS (SELECT * FROM cleaned WHERE burnout_target IS NOT NULL),
cols AS (SELECT * FROM (VALUES (0, 'stress_level'), (1, 'workload'), (2, 'sleep_quality'), (3, 'support'),
          (4, 'screen_time'), (5, 'social_media'), (6, 'work_setup'), (7, 'burnout_target'),
          (8, 'sleep_quality_was_missing'), (9, 'support_was_missing'), (10, 'screen_time_was_missing'),
          (11, 'social_media_was_missing')) AS t(pos, name)),
long AS (SELECT row_number() OVER () AS rid, * FROM c),
cells AS (
  SELECT l.rid, k.pos, CASE k.pos WHEN 0 THEN stress_level WHEN 1 THEN workload WHEN 2 THEN sleep_quality
         WHEN 3 THEN support WHEN 4 THEN screen_time WHEN 5 THEN social_media WHEN 6 THEN work_setup
         WHEN 7 THEN burnout_target WHEN 8 THEN sleep_quality_was_missing WHEN 9 THEN support_was_missing
         WHEN 10 THEN screen_time_was_missing ELSE social_media_was_missing END::DOUBLE AS v
  FROM long l, cols k)
SELECT CAST(a.pos AS INTEGER) AS i, CAST(b.pos AS INTEGER) AS j, ca.name AS feature_i, cb.name AS feature_j,
       CASE WHEN a.pos = b.pos THEN CASE WHEN var_pop(a.v) > 0 THEN 1.0 END
            WHEN var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS corr
FROM cells a JOIN cells b ON a.rid = b.rid JOIN cols ca ON ca.pos = a.pos JOIN cols cb ON cb.pos = b.pos
GROUP BY a.pos, b.pos, ca.name, cb.name
