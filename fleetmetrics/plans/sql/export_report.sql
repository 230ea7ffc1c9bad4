SELECT rental_date, sum(total_amount) AS total_revenue
FROM rentals
GROUP BY ALL
ORDER BY rental_date NULLS LAST
