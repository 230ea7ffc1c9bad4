SELECT DISTINCT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time,
       pickup_location, dropoff_location, total_amount, rental_date
FROM deliveries
