WITH hires AS (
    SELECT vehicle_id, start_second, end_second FROM rentals
    WHERE vehicle_id IS NOT NULL AND seconds > 0
),
spell_starts AS (
    -- A spell begins where every rental that started earlier has already ended.
    SELECT h.vehicle_id, h.start_second - max(earlier.end_second) AS gap
    FROM hires h
    LEFT JOIN hires earlier
        ON earlier.vehicle_id = h.vehicle_id AND earlier.start_second < h.start_second
    GROUP BY h.vehicle_id, h.start_second
    HAVING gap IS NULL OR gap > 0
),
spans AS (SELECT vehicle_id, max(end_second) - min(start_second) AS span FROM hires GROUP BY ALL)
SELECT vehicle_id,
       count(*) AS spells,
       (span - coalesce(sum(gap), 0)) / 3600 AS busy_hours,
       coalesce(sum(gap), 0) / 3600 AS idle_hours,
       coalesce(max(gap), 0) / 3600 AS longest_idle_hours,
       busy_hours / (busy_hours + idle_hours) AS utilization
FROM spell_starts JOIN spans USING (vehicle_id)
GROUP BY vehicle_id, span
