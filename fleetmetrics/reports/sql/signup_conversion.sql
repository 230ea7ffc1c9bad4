WITH accounts AS (
    SELECT user_id, min(instant::DATE) AS signed_up
    FROM users LEFT JOIN readable_times ON text = creation_date
    WHERE user_id IS NOT NULL GROUP BY ALL
),
waits AS (
    SELECT signed_up, count(r.user_id) > 0 AS has_rented, min(rental_date) - signed_up AS wait
    FROM accounts a LEFT JOIN rentals r ON r.user_id = a.user_id
    GROUP BY a.user_id, signed_up
)
SELECT date_trunc('month', signed_up)::DATE AS signup_month,
       count(*) AS accounts,
       count(*) FILTER (has_rented) AS converted,
       count(*) FILTER (wait <= 30) AS converted_30d,
       count(*) FILTER (wait <= 90) AS converted_90d,
       converted / accounts AS conversion_rate,
       avg(if(wait < 0, 0, wait)) AS avg_days_to_first_rental
FROM waits GROUP BY signup_month
