SELECT vehicle_type, sum(seconds) / 3600 AS total_rental_hours, sum(total_amount) AS total_revenue
FROM rentals LEFT JOIN vehicles USING (vehicle_id)
GROUP BY ALL
