SELECT rental_id, user_id, vehicle_id,
       start_time AS rental_start_time, end_time AS rental_end_time,
       pickup_location, dropoff_location, total_amount,
       seconds / 3600 AS rental_duration_hours, rental_date
FROM rentals
WHERE seconds >= 0
