, weeks AS (
  SELECT DISTINCT user_id, time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS week_start FROM actions
), cohorts AS (
  SELECT user_id, min(week_start) AS cohort_start FROM weeks GROUP BY 1
), sizes AS (
  SELECT cohort_start, count(*) AS cohort_users FROM cohorts GROUP BY 1
)
SELECT cohort_start, week_start, cohort_users, count(*) AS active_users, count(*) / cohort_users AS share
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_start) GROUP BY 1, 2, 3
