WITH positions AS (
    SELECT location_id, radians(avg(latitude)) AS lat, radians(avg(longitude)) AS lon
    FROM locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
)
SELECT pickup_location, dropoff_location,
       count(*) AS rentals,
       sum(total_amount) AS total_revenue,
       avg(seconds) FILTER (seconds >= 0) / 3600 AS avg_hours,
       2 * 6371 * asin(sqrt(
           sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
       )) AS distance_km
FROM rentals
LEFT JOIN positions a ON a.location_id = pickup_location
LEFT JOIN positions b ON b.location_id = dropoff_location
WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
GROUP BY ALL
