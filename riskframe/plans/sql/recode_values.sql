SELECT n.name AS dataset_source, 'work_setup' AS feature, wfh_setup_available AS raw_value,
       CASE wfh_setup_available WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 WHEN 'Hybrid' THEN 0.5 ELSE 0.0 END::DOUBLE AS code,
       count(*) AS n_rows
FROM burnout_survey, (VALUES ('employee_burnout'), ('hackerearth_burnout')) AS n(name)
GROUP BY ALL
UNION ALL
SELECT 'workplace_mental', 'work_setup', remote_work,
       CASE remote_work WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 WHEN 'Hybrid' THEN 0.5 ELSE 0.0 END, count(*)
FROM workplace_survey WHERE burnout_risk IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'workplace_mental', 'support', has_mental_health_support,
       CASE has_mental_health_support WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 ELSE 0.0 END, count(*)
FROM workplace_survey WHERE burnout_risk IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'healthcare_mental', 'support', access_to_eaps,
       CASE access_to_eaps WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 ELSE 0.0 END, count(*)
FROM healthcare_survey GROUP BY ALL
UNION ALL
SELECT 'screen_time', 'stress_level', stress_level,
       CASE stress_level WHEN 'Low' THEN 3.0 WHEN 'Medium' THEN 6.0 WHEN 'High' THEN 9.0 ELSE 6.0 END, count(*)
FROM screen_time_survey GROUP BY ALL
UNION ALL
SELECT 'additional_train', 'work_setup', CAST(f.wfh_setup_available_yes AS VARCHAR), 0.0, count(*)
FROM extra_features f JOIN extra_labels l ON f.row_pos = l.row_pos GROUP BY ALL
UNION ALL
SELECT dataset_source, 'work_setup', NULL, 0.0, count(*) FROM unified
WHERE dataset_source IN ('student_resilience', 'student_stress', 'tech_usage', 'screen_time', 'healthcare_mental')
GROUP BY dataset_source
