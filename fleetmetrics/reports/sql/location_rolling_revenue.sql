WITH days AS (
    SELECT pickup_location, rental_date, count(*) AS n, coalesce(sum(total_amount), 0) AS revenue
    FROM rentals
    GROUP BY ALL
),
looking_back AS (
    SELECT pickup_location, d.rental_date, d.rental_date - e.rental_date AS age, e.n, e.revenue
    FROM days d JOIN days e USING (pickup_location)
    WHERE age BETWEEN 0 AND 55
)
SELECT pickup_location, rental_date,
       sum(revenue) FILTER (age < 1) AS revenue_1d,
       sum(revenue) FILTER (age < 7) AS revenue_7d,
       sum(revenue) FILTER (age < 28) AS revenue_28d,
       (sum(n) FILTER (age < 28))::BIGINT AS rentals_28d,
       rentals_28d / sum(n) FILTER (age >= 28) - 1 AS rentals_growth
FROM looking_back
GROUP BY pickup_location, rental_date
