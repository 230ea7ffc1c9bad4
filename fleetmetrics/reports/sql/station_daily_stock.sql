WITH used AS (
    SELECT * FROM rentals WHERE vehicle_id IS NOT NULL AND seconds > 0
), midnights AS (
    SELECT DISTINCT rental_date AS stock_date, epoch(rental_date)::BIGINT AS instant FROM used
), standing AS (
    SELECT stock_date, instant, vehicle_id,
           max({'at': end_second, 'known': dropoff_location IS NOT NULL,
                'station': dropoff_location}) AS last_return
    FROM midnights JOIN used ON start_second <= instant
    GROUP BY ALL HAVING max(end_second) <= instant
)
SELECT last_return.station AS location_id, stock_date, count(*) AS standing_vehicles,
       count(*) FILTER (instant - last_return.at >= 168 * 3600) AS long_idle_vehicles
FROM standing WHERE last_return.known GROUP BY ALL
