WITH RECURSIVE holders AS (
    SELECT DISTINCT user_id, kind,
           translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS shared
    FROM (
        SELECT user_id, 'email' AS kind, email AS text FROM users
        UNION ALL SELECT user_id, 'licence', driver_license_number FROM users
    )
    WHERE user_id IS NOT NULL AND shared <> ''
),
links AS (
    SELECT a.user_id AS here, b.user_id AS there FROM holders a JOIN holders b USING (kind, shared)
),
reachable AS (
    SELECT user_id, user_id AS other FROM users WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, there FROM reachable JOIN links ON here = other
),
members AS (SELECT user_id, min(other) AS customer_id FROM reachable GROUP BY ALL),
spends AS (SELECT user_id, sum(total_amount) AS spend FROM rentals GROUP BY ALL)
SELECT user_id, customer_id,
       count(*) OVER (PARTITION BY customer_id) AS accounts,
       coalesce(sum(spend) OVER (PARTITION BY customer_id), 0) AS customer_spent
FROM members LEFT JOIN spends USING (user_id)
