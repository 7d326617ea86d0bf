SELECT n.name AS source, 'burnout_survey' AS table_name, count(*) AS rows_read, 0 AS rows_rejected, count(*) AS rows_loaded
FROM burnout_survey, (VALUES ('employee_burnout'), ('hackerearth_burnout')) AS n(name) GROUP BY n.name
UNION ALL SELECT 'workplace_mental', 'workplace_survey', count(*), count_if(burnout_risk IS NULL), count(burnout_risk) FROM workplace_survey
UNION ALL SELECT 'student_resilience', 'student_resilience', count(*), 0, count(*) FROM student_resilience
UNION ALL SELECT 'student_stress', 'student_stress', count(*), 0, count(*) FROM student_stress
UNION ALL SELECT 'tech_usage', 'tech_usage', count(*), 0, count(*) FROM tech_usage
UNION ALL SELECT 'screen_time', 'screen_time_survey', count(*), 0, count(*) FROM screen_time_survey
UNION ALL SELECT 'healthcare_mental', 'healthcare_survey', count(*), 0, count(*) FROM healthcare_survey
UNION ALL SELECT 'additional_train', 'extra_features', count(*), count_if(l.row_pos IS NULL), count(l.row_pos)
FROM extra_features f LEFT JOIN extra_labels l ON f.row_pos = l.row_pos
