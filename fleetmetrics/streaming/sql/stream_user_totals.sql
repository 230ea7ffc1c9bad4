SELECT user_id,
       count(*) AS user_total_transactions,
       sum(total_amount) AS user_total_spent,
       sum(seconds) / 3600 AS user_total_hours
FROM newest_deliveries
GROUP BY ALL
