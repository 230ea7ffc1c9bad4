SELECT vehicle_type, count(*) AS total_rentals
FROM rentals LEFT JOIN vehicles USING (vehicle_id)
GROUP BY ALL
ORDER BY total_rentals DESC, vehicle_type NULLS LAST
LIMIT 1
