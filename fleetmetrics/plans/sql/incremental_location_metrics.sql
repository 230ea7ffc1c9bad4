WITH current_rentals AS (
    FROM newest_deliveries
    UNION ALL BY NAME
    FROM rentals ANTI JOIN newest_deliveries USING (rental_id)
)
SELECT pickup_location, location_name,
       sum(total_amount) AS total_revenue,
       count(*) AS total_transactions,
       avg(total_amount) AS avg_transaction,
       max(total_amount) AS max_transaction,
       min(total_amount) AS min_transaction,
       count(DISTINCT vehicle_id) AS unique_vehicles
FROM current_rentals LEFT JOIN locations ON pickup_location = location_id
GROUP BY ALL
