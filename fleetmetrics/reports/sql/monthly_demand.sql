WITH calendar AS (
    SELECT unnest(generate_series(min(rental_date), max(rental_date), INTERVAL 1 DAY))::DATE AS day
    FROM rentals
),
months AS (
    SELECT date_trunc('month', day)::DATE AS month_start,
           count(rental_date) AS total_transactions,
           coalesce(sum(total_amount), 0) AS total_revenue
    FROM calendar LEFT JOIN rentals ON day = rental_date
    GROUP BY ALL
)
SELECT *,
       total_transactions / nullif(lag(total_transactions) OVER (ORDER BY month_start), 0) - 1
           AS transactions_growth
FROM months
