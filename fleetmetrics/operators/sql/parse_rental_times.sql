SELECT rental_id, user_id, vehicle_id,
       start_time AS rental_start_time, end_time AS rental_end_time,
       pickup_location, dropoff_location, total_amount
FROM rentals
