WITH totals AS (
    SELECT user_id,
           count(*) AS user_total_transactions,
           sum(total_amount) AS user_total_spent,
           sum(seconds) / 3600 AS user_total_hours,
           max(total_amount) AS user_max_transaction,
           min(total_amount) AS user_min_transaction,
           avg(total_amount) AS user_avg_transaction
    FROM rentals
    GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN users USING (user_id)
