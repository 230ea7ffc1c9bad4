WITH totals AS (SELECT user_id, sum(total_amount) AS user_total_spent FROM rentals GROUP BY ALL)
SELECT user_id, first_name, last_name, user_total_spent
FROM totals LEFT JOIN users USING (user_id)
ORDER BY round(user_total_spent, 4) DESC NULLS LAST, user_id, first_name, last_name
LIMIT 5
