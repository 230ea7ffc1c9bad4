SELECT 'rental_transactions' AS dataset, count(*) AS row_count FROM rental_transactions
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'users', count(*) FROM users
