WITH responses AS (
  SELECT DISTINCT ON (response_id) company_id, burn_rate,
         date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS month
  FROM burnout_survey
), months AS (
  SELECT company_id, month, count(*) AS n_responses,
         count(*) FILTER (WHERE burn_rate > 0.5 AND NOT isnan(burn_rate)) AS n_burned
  FROM responses GROUP BY ALL
)
SELECT m.company_id, m.month, m.n_responses, m.n_burned, 100.0 * m.n_burned / m.n_responses AS burned_pct,
       100.0 * p.n_burned / p.n_responses AS prev_burned_pct
FROM months m LEFT JOIN months p ON p.company_id = m.company_id AND p.month = m.month - INTERVAL 1 MONTH
