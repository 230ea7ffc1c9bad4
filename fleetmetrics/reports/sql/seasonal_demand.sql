WITH calendar AS (
    SELECT unnest(generate_series(min(rental_date), max(rental_date), INTERVAL 1 DAY))::DATE AS day
    FROM rentals
)
SELECT month(day)::INT AS month_of_year,
       count(rental_date) / count(DISTINCT day) AS avg_daily_rentals,
       avg_daily_rentals * (SELECT count(*) FROM calendar)
           / (SELECT count(rental_date) FROM rentals) AS seasonal_index
FROM calendar LEFT JOIN rentals ON day = rental_date
GROUP BY month_of_year
