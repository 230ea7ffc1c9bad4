WITH days AS (
    SELECT *,
           unnest(generate_series(
               floor(start_second / 86400)::BIGINT,
               floor(greatest(start_second, end_second - 1) / 86400)::BIGINT
           )) AS day
    FROM rentals
    WHERE seconds >= 0
),
parts AS (
    SELECT *, least(end_second, (day + 1) * 86400) - greatest(start_second, day * 86400) AS part
    FROM days
)
SELECT DATE '1970-01-01' + day::INT AS calendar_date,
       count(*) AS rentals_on_hire,
       sum(part) / 3600 AS hired_hours,
       sum(coalesce(total_amount, 0) * if(seconds = 0, 1, part / seconds)) AS earned_revenue
FROM parts
GROUP BY ALL
