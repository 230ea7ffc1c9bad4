SELECT vehicle_type, count(*) AS total_rentals, count(*) / sum(count(*)) OVER () AS rental_share
FROM rentals LEFT JOIN vehicles USING (vehicle_id)
GROUP BY vehicle_type
