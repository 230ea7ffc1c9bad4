SELECT state, city, rental_date,
       (rental_date - min(rental_date) OVER (PARTITION BY state, city))::INT AS days_since_launch,
       sum(total_amount) AS total_revenue,
       sum(sum(total_amount)) OVER (PARTITION BY state, city ORDER BY rental_date)
           AS cumulative_revenue
FROM rentals JOIN locations ON pickup_location = location_id
WHERE city IS NOT NULL AND rental_date IS NOT NULL
GROUP BY state, city, rental_date
