SELECT location_name, sum(total_amount) AS total_revenue
FROM rentals LEFT JOIN locations ON pickup_location = location_id
GROUP BY pickup_location, location_name
ORDER BY round(total_revenue, 4) DESC NULLS LAST, pickup_location, location_name
LIMIT 1
