SELECT vehicle_id, * EXCLUDE (vehicle_id)
FROM rental_transactions LEFT JOIN vehicles USING (vehicle_id)
