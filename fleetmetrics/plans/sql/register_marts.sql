WITH marts AS (
    SELECT 'location_metrics' AS table_name,
           ['pickup_location bigint', 'location_name string', 'total_revenue double',
            'total_transactions bigint', 'avg_transaction double', 'max_transaction double',
            'min_transaction double', 'unique_vehicles bigint'] AS definitions,
           count(DISTINCT (pickup_location, nullif(location_name, ''))) AS row_count
    FROM rentals LEFT JOIN locations ON pickup_location = location_id
    UNION ALL
    SELECT 'vehicle_metrics',
           ['vehicle_type string', 'total_rental_hours double', 'total_revenue double'],
           count(DISTINCT coalesce(vehicle_type, ''))
    FROM rentals r LEFT JOIN vehicles v ON nullif(r.vehicle_id, '') = v.vehicle_id
    UNION ALL
    SELECT 'daily_metrics',
           ['rental_date date', 'total_transactions bigint', 'total_revenue double'],
           count(*)
    FROM (SELECT DISTINCT rental_date FROM rentals)
    UNION ALL
    SELECT 'user_metrics',
           ['user_id string', 'user_total_transactions bigint', 'user_total_spent double',
            'user_total_hours double', 'user_max_transaction double', 'user_min_transaction double',
            'user_avg_transaction double', 'first_name string', 'last_name string', 'email string',
            'phone_number string', 'driver_license_number string', 'driver_license_expiry string',
            'creation_date string', 'is_active int'],
           count(*)
    FROM (SELECT DISTINCT nullif(user_id, '') AS id FROM rentals) LEFT JOIN users ON id = user_id
),
listed AS (
    SELECT *, unnest(definitions) AS definition, generate_subscripts(definitions, 1) AS place
    FROM marts
)
SELECT table_name, split_part(definition, ' ', 1) AS column_name, place::INT AS position,
       split_part(definition, ' ', 2) AS data_type, row_count
FROM listed
