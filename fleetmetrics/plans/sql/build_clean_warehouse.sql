WITH checked AS (
    SELECT *,
           (user_id, vehicle_id, rental_start_time, rental_end_time,
            pickup_location, dropoff_location, total_amount) AS record,
           CASE WHEN rental_id IS NULL THEN 'missing_id'
                WHEN seconds IS NULL OR seconds < 0 THEN 'bad_time'
                WHEN total_amount IS NULL THEN 'missing_amount'
                WHEN NOT EXISTS (FROM users u WHERE u.user_id = r.user_id) THEN 'unknown_user'
                WHEN NOT EXISTS (FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)
                    THEN 'unknown_vehicle'
                WHEN NOT EXISTS (FROM locations l WHERE l.location_id = r.pickup_location)
                    THEN 'unknown_station' END AS fault
    FROM rentals r
), judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN count(DISTINCT record) OVER same_id > 1 THEN 'conflict'
                WHEN row_number() OVER same_id > 1 THEN 'repeat'
                ELSE 'clean' END AS outcome
    FROM checked
    WINDOW same_id AS (PARTITION BY rental_id, fault)
)
SELECT date_trunc('month', rental_date)::DATE AS month_start, outcome,
       count(*) AS rentals, sum(total_amount) AS total_revenue
FROM judged GROUP BY ALL
