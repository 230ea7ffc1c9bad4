WITH events AS (
    SELECT pickup_location, unnest([start_second, end_second]) AS moment, unnest([1, -1]) AS change
    FROM rentals
    WHERE pickup_location IS NOT NULL AND seconds > 0
),
levels AS (
    SELECT pickup_location,
           count(*) OVER (PARTITION BY pickup_location) // 2 AS rentals,
           (sum(change) OVER (PARTITION BY pickup_location ORDER BY moment))::BIGINT AS peak_rentals,
           make_timestamp(moment * 1000000) AS peak_time
    FROM events
)
SELECT * FROM levels
QUALIFY row_number() OVER (PARTITION BY pickup_location ORDER BY peak_rentals DESC, peak_time) = 1
