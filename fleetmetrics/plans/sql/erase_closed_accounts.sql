WITH closed AS (
    SELECT user_id AS closed_id FROM users
    WHERE user_id IS NOT NULL
    GROUP BY ALL HAVING bool_and(is_active IS NOT DISTINCT FROM 0)
), totals AS (
    SELECT if(closed_id IS NULL, user_id, NULL) AS user_id,
           count(*) AS user_total_transactions,
           sum(total_amount) AS user_total_spent,
           sum(seconds) / 3600 AS user_total_hours,
           max(total_amount) AS user_max_transaction,
           min(total_amount) AS user_min_transaction,
           avg(total_amount) AS user_avg_transaction
    FROM rentals LEFT JOIN closed ON closed_id = user_id
    GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN users USING (user_id)
