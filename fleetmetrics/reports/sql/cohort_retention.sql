WITH dated AS (
    SELECT *, date_trunc('month', min(rental_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM rentals
    WHERE user_id IS NOT NULL AND rental_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, rental_date)::INT AS months_since,
       cohort_users,
       count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention,
       sum(total_amount) AS total_revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
