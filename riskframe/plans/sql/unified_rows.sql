-- Unified rows of the nine sources (NaN read as NULL, null target value gives 0).
SELECT n.name AS dataset_source, response_id AS source_row_id,
       CASE WHEN isnan(mental_fatigue_score) THEN NULL ELSE mental_fatigue_score END AS stress_level,
       CASE WHEN isnan(resource_allocation) THEN NULL ELSE resource_allocation END AS workload,
       CAST(NULL AS DOUBLE) AS sleep_quality, CAST(NULL AS DOUBLE) AS support,
       CAST(NULL AS DOUBLE) AS screen_time, CAST(NULL AS DOUBLE) AS social_media,
       CAST(CASE wfh_setup_available WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 WHEN 'Hybrid' THEN 0.5 ELSE 0.0 END AS DOUBLE) AS work_setup,
       CASE WHEN NOT isnan(burn_rate) AND burn_rate > 0.5 THEN 1 ELSE 0 END AS burnout_target
FROM burnout_survey, (VALUES ('employee_burnout'), ('hackerearth_burnout')) AS n(name)
UNION ALL
SELECT 'workplace_mental', employee_id,
       CASE WHEN isnan(stress_level) THEN NULL ELSE stress_level END, NULL, NULL,
       CASE has_mental_health_support WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 ELSE 0.0 END, NULL, NULL,
       CASE remote_work WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 WHEN 'Hybrid' THEN 0.5 ELSE 0.0 END,
       burnout_risk
FROM workplace_survey WHERE burnout_risk IS NOT NULL
UNION ALL
SELECT 'student_resilience', student_id,
       CASE WHEN isnan(anxiety_score) THEN NULL ELSE anxiety_score END,
       CASE WHEN isnan(stress_level) THEN NULL ELSE stress_level END,
       CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END,
       CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END, NULL, NULL, 0.0,
       CASE WHEN mental_health_status >= 2 THEN 1 ELSE 0 END
FROM student_resilience
UNION ALL
SELECT 'student_stress', record_id, anxiety_level, study_load, sleep_quality, social_support,
       NULL, NULL, 0.0, CASE WHEN stress_level >= 1 THEN 1 ELSE 0 END
FROM student_stress
UNION ALL
SELECT 'tech_usage', user_id,
       CASE WHEN isnan(stress_level) THEN NULL ELSE stress_level END, NULL,
       CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END, NULL,
       CASE WHEN isnan(screen_time_hours) THEN NULL ELSE screen_time_hours END,
       social_media_platforms_used, 0.0,
       CASE WHEN NOT isnan(mood_score) AND mood_score < 5 THEN 1 ELSE 0 END
FROM tech_usage
UNION ALL
SELECT 'screen_time', person_id,
       CASE stress_level WHEN 'Low' THEN 3.0 WHEN 'Medium' THEN 6.0 WHEN 'High' THEN 9.0 ELSE 6.0 END, NULL,
       CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END, NULL,
       CASE WHEN isnan(screen_time_hours) THEN NULL ELSE screen_time_hours END,
       CASE WHEN isnan(social_media_usage_hours) THEN NULL ELSE social_media_usage_hours END, 0.0,
       CASE WHEN mental_health_status IN ('Poor', 'Fair') THEN 1 ELSE 0 END
FROM screen_time_survey
UNION ALL
SELECT 'healthcare_mental', worker_id,
       CASE WHEN isnan(stress_level) THEN NULL ELSE stress_level END, NULL, NULL,
       CASE access_to_eaps WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 ELSE 0.0 END, NULL, NULL, 0.0,
       CASE WHEN burnout_frequency = 'Often' THEN 1 ELSE 0 END
FROM healthcare_survey
UNION ALL
SELECT 'additional_train', f.row_pos,
       CASE WHEN isnan(f.mental_fatigue_score) THEN NULL ELSE f.mental_fatigue_score END,
       CASE WHEN isnan(f.resource_allocation) THEN NULL ELSE f.resource_allocation END,
       NULL, NULL, NULL, NULL, 0.0,
       CASE WHEN NOT isnan(l.burn_rate) AND l.burn_rate > 0.5 THEN 1 ELSE 0 END
FROM extra_features f JOIN extra_labels l ON f.row_pos = l.row_pos
