SELECT date_trunc('quarter', rental_date)::DATE AS quarter_start, state,
       sum(total_amount) AS total_revenue
FROM rentals JOIN locations ON pickup_location = location_id
WHERE state IS NOT NULL AND rental_date IS NOT NULL
GROUP BY quarter_start, state
QUALIFY rank() OVER (PARTITION BY quarter_start ORDER BY round(total_revenue, 4) DESC NULLS LAST) = 1
