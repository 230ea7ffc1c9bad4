WITH current_rentals AS (
    FROM newest_deliveries
    UNION ALL BY NAME
    FROM rentals ANTI JOIN newest_deliveries USING (rental_id)
)
SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time,
       pickup_location, dropoff_location, total_amount, delivery_id
FROM current_rentals
