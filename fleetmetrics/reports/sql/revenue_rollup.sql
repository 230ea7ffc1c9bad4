SELECT CASE grouping(state, city, pickup_location)
           WHEN 0 THEN 'location' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'company'
       END AS level,
       state, city, pickup_location,
       count(*) AS total_transactions,
       sum(total_amount) AS total_revenue,
       count(DISTINCT vehicle_id) AS unique_vehicles,
       count(DISTINCT user_id) AS unique_users
FROM rentals LEFT JOIN locations ON pickup_location = location_id
GROUP BY ROLLUP (state, city, pickup_location)
HAVING count(*) > 0
