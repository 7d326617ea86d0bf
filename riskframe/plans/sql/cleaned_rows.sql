-- Cleaned rows: indicators and class-median fill above 50 % nulls, global median otherwise.
SELECT u.dataset_source, u.source_row_id,
  COALESCE(u.stress_level, CASE WHEN s.p_stress_level > 50 THEN c.m_stress_level ELSE g.m_stress_level END) AS stress_level,
  COALESCE(u.workload, CASE WHEN s.p_workload > 50 THEN c.m_workload ELSE g.m_workload END) AS workload,
  COALESCE(u.sleep_quality, CASE WHEN s.p_sleep_quality > 50 THEN c.m_sleep_quality ELSE g.m_sleep_quality END) AS sleep_quality,
  COALESCE(u.support, CASE WHEN s.p_support > 50 THEN c.m_support ELSE g.m_support END) AS support,
  COALESCE(u.screen_time, CASE WHEN s.p_screen_time > 50 THEN c.m_screen_time ELSE g.m_screen_time END) AS screen_time,
  COALESCE(u.social_media, CASE WHEN s.p_social_media > 50 THEN c.m_social_media ELSE g.m_social_media END) AS social_media,
  COALESCE(u.work_setup, CASE WHEN s.p_work_setup > 50 THEN c.m_work_setup ELSE g.m_work_setup END) AS work_setup,
  u.burnout_target,
  CASE WHEN u.sleep_quality IS NULL THEN 1 ELSE 0 END AS sleep_quality_was_missing,
  CASE WHEN u.support IS NULL THEN 1 ELSE 0 END AS support_was_missing,
  CASE WHEN u.screen_time IS NULL THEN 1 ELSE 0 END AS screen_time_was_missing,
  CASE WHEN u.social_media IS NULL THEN 1 ELSE 0 END AS social_media_was_missing
FROM unified u
CROSS JOIN (SELECT 100.0 * count_if(stress_level IS NULL) / count(*) AS p_stress_level,
                   100.0 * count_if(workload IS NULL) / count(*) AS p_workload,
                   100.0 * count_if(sleep_quality IS NULL) / count(*) AS p_sleep_quality,
                   100.0 * count_if(support IS NULL) / count(*) AS p_support,
                   100.0 * count_if(screen_time IS NULL) / count(*) AS p_screen_time,
                   100.0 * count_if(social_media IS NULL) / count(*) AS p_social_media,
                   100.0 * count_if(work_setup IS NULL) / count(*) AS p_work_setup FROM unified) s
CROSS JOIN (SELECT median(stress_level) AS m_stress_level, median(workload) AS m_workload,
                   median(sleep_quality) AS m_sleep_quality, median(support) AS m_support,
                   median(screen_time) AS m_screen_time, median(social_media) AS m_social_media,
                   median(work_setup) AS m_work_setup FROM unified) g
JOIN (SELECT burnout_target, median(stress_level) AS m_stress_level, median(workload) AS m_workload,
             median(sleep_quality) AS m_sleep_quality, median(support) AS m_support,
             median(screen_time) AS m_screen_time, median(social_media) AS m_social_media,
             median(work_setup) AS m_work_setup
      FROM unified WHERE burnout_target IS NOT NULL GROUP BY burnout_target) c
  ON c.burnout_target = u.burnout_target
