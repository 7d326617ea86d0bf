WITH v AS (
  SELECT 'date_of_joining' AS column_name, date_of_joining AS value FROM burnout_survey
  UNION ALL SELECT 'gender', gender FROM burnout_survey
  UNION ALL SELECT 'company_type', company_type FROM burnout_survey
  UNION ALL SELECT 'wfh_setup_available', wfh_setup_available FROM burnout_survey
), c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C") AS r
           FROM c WHERE value IS NOT NULL)
SELECT k.column_name, COALESCE(r.value, 'Unknown') AS mode, COALESCE(r.n, 0) AS mode_rows,
       COALESCE((SELECT n FROM c WHERE c.column_name = k.column_name AND c.value IS NULL), 0) AS filled
FROM (SELECT DISTINCT column_name FROM v) k LEFT JOIN ranked r ON r.column_name = k.column_name AND r.r = 1
