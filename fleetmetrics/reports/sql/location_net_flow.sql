WITH trips AS (
    SELECT * FROM rentals
    WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL AND seconds >= 0
),
movements AS (
    SELECT pickup_location AS location_id, start_time AS instant, -1 AS flow FROM trips
    UNION ALL SELECT dropoff_location, end_time, 1 FROM trips
)
SELECT location_id, date_trunc('month', instant)::DATE AS month_start,
       count(*) FILTER (flow < 0) AS pickups,
       count(*) FILTER (flow > 0) AS dropoffs,
       sum(flow)::BIGINT AS net_flow,
       (sum(sum(flow)) OVER (PARTITION BY location_id ORDER BY month_start))::BIGINT
           AS cumulative_net_flow
FROM movements
GROUP BY location_id, month_start
