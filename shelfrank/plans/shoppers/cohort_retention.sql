-- uses: interactions
WITH cohorts AS (
    SELECT user_id, min(ts)::DATE AS cohort_date FROM interactions GROUP BY ALL
), sizes AS (
    SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY ALL
)
SELECT cohort_date, (ts::DATE - cohort_date)::INT AS day_offset,
    count(DISTINCT user_id) AS active_users, cohort_users,
    count(DISTINCT user_id) / cohort_users AS retention
FROM interactions JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day_offset, cohort_users
