WITH customers AS (
    SELECT sum(total_amount) AS spend, avg(sum(total_amount)) OVER () AS mean
    FROM rentals
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT CASE WHEN spend >= 1.25 * mean THEN 'high'
            WHEN spend IS NULL OR spend < 0.75 * mean THEN 'low'
            ELSE 'mid' END AS segment,
       count(*) AS users,
       sum(spend) AS total_spent,
       sum(spend) / nullif((SELECT sum(spend) FROM customers), 0) AS revenue_share
FROM customers
GROUP BY segment
