WITH trips AS (
    FROM rentals
    WHERE vehicle_id IS NOT NULL AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND seconds > 0
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, start_second
        ORDER BY end_second DESC, dropoff_location DESC, pickup_location DESC
    ) = 1
),
handovers AS (
    SELECT earlier.dropoff_location AS from_location, trip.pickup_location AS to_location,
           trip.start_second - earlier.end_second AS gap
    FROM trips trip
    JOIN trips earlier
      ON earlier.vehicle_id = trip.vehicle_id AND earlier.start_second < trip.start_second
    QUALIFY row_number() OVER (
        PARTITION BY trip.vehicle_id, trip.start_second
        ORDER BY earlier.end_second DESC, earlier.dropoff_location DESC
    ) = 1
)
SELECT from_location, to_location, count(*) AS moves, avg(gap) / 3600 AS avg_gap_hours
FROM handovers WHERE gap >= 0 AND from_location <> to_location GROUP BY ALL
