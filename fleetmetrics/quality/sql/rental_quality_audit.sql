WITH variants AS (SELECT DISTINCT * FROM rental_transactions),
conflicts AS (SELECT rental_id FROM variants GROUP BY rental_id HAVING count(*) > 1),
failures AS (
    SELECT count(*) - count(rental_id) AS missing_rental_id,
           count(*) - count(user_id) AS missing_user_id,
           count(*) - count(vehicle_id) AS missing_vehicle_id,
           count(*) - count(pickup_location) AS missing_pickup_location,
           count(*) - count(total_amount) AS missing_total_amount,
           count(*) FILTER (total_amount < 0) AS negative_amount,
           count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS unreadable_time,
           count(*) FILTER (seconds < 0) AS negative_duration,
           count(*) - (SELECT count(*) FROM variants) AS repeated_row,
           count(*) FILTER (rental_id IN (FROM conflicts)) AS conflicting_id
    FROM rentals
)
SELECT rule, failed_rows, failed_rows / nullif((SELECT count(*) FROM rentals), 0) AS failed_share
FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME rule VALUE failed_rows)
