WITH records AS (
    SELECT 'logged' AS kind, rental_date, total_amount FROM rentals
    UNION ALL
    SELECT 'replaced', rental_date, total_amount
    FROM rentals SEMI JOIN newest_deliveries USING (rental_id)
    UNION ALL
    SELECT 'restated', rental_date, total_amount
    FROM rentals ANTI JOIN newest_deliveries USING (rental_id)
    UNION ALL
    SELECT unnest(['delivered', 'restated']), rental_date, total_amount FROM newest_deliveries
)
SELECT date_trunc('month', rental_date)::DATE AS month_start,
       count(*) FILTER (kind = 'logged') AS logged_rentals,
       coalesce(sum(total_amount) FILTER (kind = 'logged'), 0) AS logged_revenue,
       count(*) FILTER (kind = 'replaced') AS replaced_rentals,
       coalesce(sum(total_amount) FILTER (kind = 'replaced'), 0) AS replaced_revenue,
       count(*) FILTER (kind = 'delivered') AS delivered_rentals,
       coalesce(sum(total_amount) FILTER (kind = 'delivered'), 0) AS delivered_revenue,
       count(*) FILTER (kind = 'restated') AS restated_rentals,
       coalesce(sum(total_amount) FILTER (kind = 'restated'), 0) AS restated_revenue
FROM records GROUP BY ALL
