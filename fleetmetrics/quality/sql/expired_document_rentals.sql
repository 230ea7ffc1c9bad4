WITH documents AS (
    SELECT rental_id, user_id, vehicle_id, rental_date,
           (SELECT max(instant)::DATE FROM users u JOIN readable_times ON text = driver_license_expiry
            WHERE u.user_id = r.user_id) AS driver_expiry,
           (SELECT max(instant)::DATE FROM vehicles v JOIN readable_times ON text = expiration_date
            WHERE v.vehicle_id = r.vehicle_id) AS vehicle_expiry
    FROM rentals r
)
SELECT *,
       CASE WHEN rental_date > driver_expiry AND rental_date > vehicle_expiry THEN 'both'
            WHEN rental_date > driver_expiry THEN 'driver'
            WHEN rental_date > vehicle_expiry THEN 'vehicle' END AS expired
FROM documents
WHERE expired IS NOT NULL
