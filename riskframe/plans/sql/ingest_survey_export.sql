WITH raw AS (
  SELECT line_id, string_split(line, ',') AS parts FROM survey_export
  WHERE trim(line, E' \t\r\n') <> ''
), fields AS (
  SELECT line_id, list_transform(parts, lambda x: CASE WHEN x NOT IN
           ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN x END) AS f
  FROM raw WHERE parts[1] <> 'Employee ID' AND len(parts) = 9
), numbers AS (
  SELECT line_id, f, list_transform(f[6:9], lambda x: CASE WHEN regexp_full_match(trim(x, E' \t\r\n'),
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x, E' \t\r\n') AS DOUBLE) END) AS n
  FROM fields
)
SELECT line_id, f[1] AS employee_code, f[2] AS date_of_joining, f[3] AS gender, f[4] AS company_type,
       f[5] AS wfh_setup_available, n[1] AS designation, n[2] AS resource_allocation,
       n[3] AS mental_fatigue_score, n[4] AS burn_rate
FROM numbers
WHERE (f[6] IS NULL) = (n[1] IS NULL) AND (f[7] IS NULL) = (n[2] IS NULL)
  AND (f[8] IS NULL) = (n[3] IS NULL) AND (f[9] IS NULL) = (n[4] IS NULL)
