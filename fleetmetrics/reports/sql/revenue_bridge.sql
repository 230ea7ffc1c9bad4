WITH quarters AS (
    SELECT state, date_trunc('quarter', rental_date)::DATE AS quarter_start,
           count(*) AS n, sum(total_amount) AS revenue,
           avg(seconds) AS length, revenue / sum(seconds) AS price
    FROM rentals JOIN locations ON location_id = pickup_location
    WHERE state IS NOT NULL AND seconds > 0 AND total_amount IS NOT NULL
    GROUP BY state, quarter_start
)
SELECT a.state, a.quarter_start, b.revenue AS revenue_year_before, a.revenue AS total_revenue,
       (a.n - b.n) * b.length * b.price AS volume_effect,
       a.n * (a.length - b.length) * b.price AS length_effect,
       a.n * a.length * (a.price - b.price) AS price_effect
FROM quarters a
JOIN quarters b ON b.state = a.state AND b.quarter_start = a.quarter_start - INTERVAL 1 YEAR
