WITH places AS (
    SELECT location_id, state, city FROM locations WHERE state IS NOT NULL AND city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY state, city) = 1
),
balances AS (
    SELECT date_trunc('month', moment)::DATE AS month_start, state, city, location_id,
           sum(change)::BIGINT AS spare
    FROM (
        SELECT unnest([pickup_location, dropoff_location]) AS location_id,
               unnest([start_time, end_time]) AS moment, unnest([-1, 1]) AS change
        FROM rentals
        WHERE seconds >= 0 AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
    ) JOIN places USING (location_id)
    GROUP BY ALL
),
city_queue AS (
    -- One row per spare or lacking vehicle. The nth spare one fills the nth gap.
    SELECT *, row_number() OVER (
        PARTITION BY month_start, state, city, spare > 0 ORDER BY abs(spare) DESC, location_id
    ) AS n
    FROM (SELECT *, unnest(range(abs(spare))) FROM balances)
),
left_over AS (
    SELECT month_start, state, location_id, sum(sign(spare))::BIGINT AS spare
    FROM (FROM city_queue QUALIFY count(*) OVER (PARTITION BY month_start, state, city, n) = 1)
    GROUP BY ALL
),
state_queue AS (
    SELECT *, row_number() OVER (
        PARTITION BY month_start, state, spare > 0 ORDER BY abs(spare) DESC, location_id
    ) AS n
    FROM (SELECT *, unnest(range(abs(spare))) FROM left_over)
)
SELECT month_start, state, 'city' AS scope,
       a.location_id AS from_location, b.location_id AS to_location, count(*) AS vehicles
FROM city_queue a JOIN city_queue b USING (month_start, state, city, n)
WHERE a.spare > 0 AND b.spare < 0 GROUP BY ALL
UNION ALL
SELECT month_start, state, 'state', a.location_id, b.location_id, count(*)
FROM state_queue a JOIN state_queue b USING (month_start, state, n)
WHERE a.spare > 0 AND b.spare < 0 GROUP BY ALL
