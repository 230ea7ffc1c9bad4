SELECT pickup_location, isodow(start_time)::INT AS weekday, hour(start_time)::INT AS hour_of_day,
       count(*) AS total_transactions,
       sum(total_amount) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_location) AS location_share
FROM rentals
WHERE pickup_location IS NOT NULL AND start_time IS NOT NULL
GROUP BY pickup_location, weekday, hour_of_day
