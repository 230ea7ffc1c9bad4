WITH gaps AS (
    SELECT user_id,
           rental_date - lag(rental_date) OVER (PARTITION BY user_id ORDER BY rental_date) AS gap
    FROM (SELECT DISTINCT user_id, rental_date FROM rentals WHERE rental_date IS NOT NULL)
),
usual AS (
    SELECT user_id, pickup_location AS station
    FROM rentals
    WHERE pickup_location IS NOT NULL
    GROUP BY user_id, pickup_location
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, pickup_location) = 1
)
SELECT user_id,
       count(*) AS rentals,
       min(rental_date) AS first_rental_date,
       max(rental_date) AS last_rental_date,
       (SELECT max(gap)::INT FROM gaps WHERE gaps.user_id = r.user_id) AS longest_gap_days,
       median(seconds) FILTER (seconds >= 0) / 3600 AS median_hours,
       (SELECT station FROM usual WHERE usual.user_id = r.user_id) AS usual_location,
       avg((pickup_location <> dropoff_location)::INT) AS one_way_share
FROM rentals r
WHERE user_id IS NOT NULL
GROUP BY user_id
