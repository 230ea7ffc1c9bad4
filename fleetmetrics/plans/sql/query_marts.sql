SELECT pickup_location, location_name,
       sum(total_amount) AS total_revenue,
       total_revenue / nullif((SELECT sum(total_amount) FROM rentals), 0) AS revenue_share,
       count(*) / nullif((SELECT count(DISTINCT rental_date) FROM rentals), 0)
           AS rentals_per_trading_day
FROM rentals LEFT JOIN locations ON pickup_location = location_id
GROUP BY pickup_location, location_name
