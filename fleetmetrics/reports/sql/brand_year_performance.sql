WITH fleet AS (
    SELECT vehicle_id, brand, vehicle_year
    FROM vehicles v LEFT JOIN readable_times ON text = last_update_timestamp
    WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id
        ORDER BY instant DESC NULLS LAST, brand DESC NULLS LAST, vehicle_year DESC NULLS LAST
    ) = 1
)
SELECT brand, vehicle_year,
       count(DISTINCT f.vehicle_id) AS vehicles,
       count(r.vehicle_id) AS rentals,
       coalesce(sum(total_amount), 0) AS total_revenue,
       total_revenue / count(DISTINCT f.vehicle_id) AS revenue_per_vehicle,
       sum(total_amount) / (sum(seconds) / 3600) AS revenue_per_hour
FROM fleet f
LEFT JOIN rentals r ON r.vehicle_id = f.vehicle_id AND seconds > 0 AND total_amount IS NOT NULL
GROUP BY brand, vehicle_year
