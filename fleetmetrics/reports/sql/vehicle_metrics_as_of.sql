SELECT vehicle_type, active,
       count(*) AS total_rentals,
       sum(seconds) / 3600 AS total_rental_hours,
       sum(total_amount) AS total_revenue
FROM rentals r
LEFT JOIN LATERAL (
    SELECT vehicle_type, active
    FROM vehicles v JOIN readable_times ON text = last_update_timestamp
    WHERE v.vehicle_id = r.vehicle_id AND instant <= r.start_time
    ORDER BY instant DESC, active DESC NULLS LAST, vehicle_type DESC NULLS LAST
    LIMIT 1
) ON true
GROUP BY ALL
