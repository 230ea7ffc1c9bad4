WITH bookings AS (
    SELECT vehicle_id, rental_id,
           make_timestamp(min(start_second) * 1000000) AS booking_start,
           make_timestamp(max(end_second) * 1000000) AS booking_end
    FROM rentals
    WHERE seconds > 0
    GROUP BY ALL
)
SELECT a.*, count(*) AS clashes
FROM bookings a JOIN bookings b
    ON a.vehicle_id = b.vehicle_id AND a.rental_id <> b.rental_id
    AND a.booking_start < b.booking_end AND b.booking_start < a.booking_end
GROUP BY ALL
