WITH keys AS (
    SELECT *, translate(trim(key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS spelling
    FROM (
        SELECT 'user_id' AS link, user_id AS key, total_amount, false AS is_known FROM rentals
        UNION ALL SELECT 'vehicle_id', vehicle_id, total_amount, false FROM rentals
        UNION ALL SELECT DISTINCT 'user_id', user_id, NULL, true FROM users
        UNION ALL SELECT DISTINCT 'vehicle_id', vehicle_id, NULL, true FROM vehicles
    )
),
known AS (FROM keys WHERE is_known),
orphans AS (
    SELECT link, key, spelling, count(*) AS rentals, sum(total_amount) AS total_revenue
    FROM keys ANTI JOIN known USING (link, key) WHERE NOT is_known GROUP BY ALL
)
SELECT link, orphans.key AS found_key, any_value(known.key) AS repaired_key, rentals, total_revenue
FROM orphans JOIN known USING (link, spelling)
GROUP BY ALL HAVING count(*) = 1
