SELECT date_trunc('week', rental_date)::DATE AS week_start, state, city,
       count(*) AS total_transactions,
       sum(total_amount) AS total_revenue,
       max(total_amount) AS max_transaction
FROM rentals LEFT JOIN locations ON pickup_location = location_id
WHERE rental_date IS NOT NULL
GROUP BY ALL
