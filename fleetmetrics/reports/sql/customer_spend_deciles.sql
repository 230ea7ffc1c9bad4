WITH customers AS (
    SELECT coalesce(sum(total_amount), 0) AS spend,
           (1 + 10 * (row_number() OVER (ORDER BY spend DESC) - 1) // count(*) OVER ())::INT
               AS decile
    FROM rentals
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT decile, count(*) AS users, sum(spend) AS total_spent, min(spend) AS min_spent,
       sum(sum(spend)) OVER (ORDER BY decile) / nullif(sum(sum(spend)) OVER (), 0)
           AS cumulative_share
FROM customers
GROUP BY decile
