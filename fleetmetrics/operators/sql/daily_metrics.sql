SELECT rental_date, count(*) AS total_transactions, sum(total_amount) AS total_revenue
FROM rentals
GROUP BY ALL
