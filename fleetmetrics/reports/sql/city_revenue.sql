SELECT state, city, sum(total_amount) AS total_revenue, count(*) AS total_transactions
FROM rentals LEFT JOIN locations ON pickup_location = location_id
GROUP BY ALL
