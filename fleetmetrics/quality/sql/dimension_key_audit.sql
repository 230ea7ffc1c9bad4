WITH links AS (
    SELECT unnest(['user_id', 'vehicle_id', 'pickup_location', 'dropoff_location']) AS link
),
used AS (
    SELECT unnest(['user_id', 'vehicle_id', 'pickup_location', 'dropoff_location']) AS link,
           unnest([user_id, vehicle_id, pickup_location::VARCHAR, dropoff_location::VARCHAR]) AS id
    FROM rental_transactions
),
listed AS (
    SELECT link, id, count(*) AS listings
    FROM (
        SELECT 'user_id' AS link, user_id AS id FROM users
        UNION ALL SELECT 'vehicle_id', vehicle_id FROM vehicles
        UNION ALL SELECT 'pickup_location', location_id::VARCHAR FROM locations
        UNION ALL SELECT 'dropoff_location', location_id::VARCHAR FROM locations
    )
    WHERE id IS NOT NULL
    GROUP BY ALL
),
orphans AS (SELECT * FROM used ANTI JOIN listed USING (link, id)),
unused AS (SELECT * FROM listed ANTI JOIN used USING (link, id)),
matches AS (SELECT * FROM used JOIN listed USING (link, id))
SELECT link,
       (SELECT count(*) FROM used WHERE link = l.link AND id IS NULL) AS null_key_rentals,
       (SELECT count(id) FROM orphans WHERE link = l.link) AS orphan_rentals,
       (SELECT count(DISTINCT id) FROM orphans WHERE link = l.link) AS orphan_keys,
       (SELECT count(*) FROM listed WHERE link = l.link AND listings > 1) AS repeated_keys,
       (SELECT count(*) FROM unused WHERE link = l.link) AS unused_keys,
       (SELECT coalesce(sum(listings - 1), 0)::BIGINT FROM matches WHERE link = l.link)
           AS extra_rows
FROM links l
