WITH counts AS (
    SELECT pickup_location, rental_date, count(*) AS rentals FROM rentals
    WHERE pickup_location IS NOT NULL AND rental_date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT rental_date, sum(rentals) AS company_rentals FROM counts GROUP BY ALL
), histories AS (
    SELECT c.pickup_location, d.rental_date, d.company_rentals, sum(c.rentals) AS history
    FROM days d JOIN counts c ON c.rental_date BETWEEN d.rental_date - 56 AND d.rental_date - 1
    GROUP BY ALL
), expected AS (
    SELECT pickup_location, rental_date, coalesce(rentals, 0) AS rentals,
           company_rentals * history / sum(history) OVER (PARTITION BY rental_date)
               AS expected_rentals
    FROM histories LEFT JOIN counts USING (pickup_location, rental_date)
)
SELECT *,
       CASE WHEN round(abs(rentals - expected_rentals), 6)
                 <= round(3 * sqrt(expected_rentals + 1), 6) THEN 'normal'
            WHEN rentals > expected_rentals THEN 'surge' ELSE 'slump' END AS signal
FROM expected
