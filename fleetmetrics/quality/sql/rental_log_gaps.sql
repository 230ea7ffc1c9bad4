WITH days AS (
    SELECT rental_date, count(*) AS n, coalesce(sum(total_amount), 0) AS revenue
    FROM rentals WHERE rental_date IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT d.rental_date + 1 AS gap_start, min(later.rental_date) - 1 AS gap_end
    FROM days d JOIN days later ON later.rental_date > d.rental_date
    GROUP BY ALL HAVING gap_start <= gap_end
)
SELECT gap_start, gap_end, (gap_end - gap_start + 1)::INT AS missing_days,
       missing_days * avg(n) AS expected_rentals, missing_days * avg(revenue) AS expected_revenue
FROM gaps JOIN days ON rental_date BETWEEN gap_start - 28 AND gap_start - 1
GROUP BY gap_start, gap_end
