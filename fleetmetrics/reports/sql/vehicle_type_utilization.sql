WITH entries AS (SELECT row_number() OVER () AS entry, vehicle_id, vehicle_type FROM vehicles)
SELECT vehicle_type,
       count(DISTINCT entry) AS fleet_size,
       count(*) FILTER (r.vehicle_id IS NULL) AS idle_vehicles,
       coalesce(sum(seconds), 0) / 3600 / fleet_size AS hours_per_vehicle,
       coalesce(sum(total_amount), 0) / fleet_size AS revenue_per_vehicle
FROM entries e LEFT JOIN rentals r ON e.vehicle_id = r.vehicle_id
GROUP BY vehicle_type
