, active AS (
  SELECT DISTINCT account_no, CAST(date_trunc('week', request_ts) AS DATE) AS week
  FROM facts WHERE is_success = 1 AND account_no IS NOT NULL
),
cohorts AS (SELECT account_no, min(week) AS cohort_week FROM active GROUP BY account_no),
sizes AS (SELECT cohort_week, count(*) AS cohort_accounts FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, cohort_accounts,
  count(*) AS active_accounts, count(*) / cohort_accounts AS retention
FROM active JOIN cohorts USING (account_no) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_accounts
