WITH marts AS (
    SELECT 'daily_metrics' AS mart, count(*) AS n, sum(total_amount) AS revenue FROM rentals
    UNION ALL SELECT 'location_metrics', count(*), sum(total_amount)
    FROM rentals LEFT JOIN locations ON pickup_location = location_id
    UNION ALL SELECT 'vehicle_metrics', NULL, sum(total_amount)
    FROM rentals LEFT JOIN vehicles USING (vehicle_id)
    UNION ALL SELECT 'user_metrics', count(*), sum(total_amount)
    FROM rentals LEFT JOIN users USING (user_id)
),
compared AS (
    SELECT mart,
           (SELECT count(*) FROM rentals) AS source_transactions,
           n AS mart_transactions,
           (SELECT coalesce(sum(total_amount), 0) FROM rentals) AS source_revenue,
           coalesce(revenue, 0) AS mart_revenue
    FROM marts
)
SELECT *,
       abs(mart_revenue - source_revenue) <= 0.005 + 1e-9 * abs(source_revenue)
           AND coalesce(mart_transactions = source_transactions, true) AS balanced
FROM compared
