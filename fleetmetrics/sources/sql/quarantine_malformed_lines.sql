WITH checked AS (
    SELECT *,
           len(texts) - CASE dataset WHEN 'vehicles' THEN 14 WHEN 'users' THEN 9 ELSE 8 END
               AS surplus,
           CASE
               WHEN dataset = 'rental_transactions' AND texts[6] <> '' AND bigints[6] IS NULL
                   THEN 'pickup_location'
               WHEN dataset = 'rental_transactions' AND texts[7] <> '' AND bigints[7] IS NULL
                   THEN 'dropoff_location'
               WHEN dataset = 'rental_transactions' AND texts[8] <> '' AND doubles[8] IS NULL
                   THEN 'total_amount'
               WHEN dataset = 'vehicles' AND texts[1] <> '' AND ints[1] IS NULL
                   THEN 'active'
               WHEN dataset = 'vehicles' AND texts[8] <> '' AND ints[8] IS NULL
                   THEN 'vehicle_year'
               WHEN dataset = 'locations' AND texts[1] <> '' AND bigints[1] IS NULL
                   THEN 'location_id'
               WHEN dataset = 'locations' AND texts[6] <> '' AND ints[6] IS NULL
                   THEN 'zip_code'
               WHEN dataset = 'locations' AND texts[7] <> '' AND doubles[7] IS NULL
                   THEN 'latitude'
               WHEN dataset = 'locations' AND texts[8] <> '' AND doubles[8] IS NULL
                   THEN 'longitude'
               WHEN dataset = 'users' AND texts[9] <> '' AND ints[9] IS NULL
                   THEN 'is_active'
           END AS bad_number
    FROM upload_fields
    WHERE dataset IN ('rental_transactions', 'vehicles', 'locations', 'users')
)
SELECT line_id, dataset,
       CASE WHEN surplus < 0 THEN 'too_few_fields'
            WHEN surplus > 0 THEN 'too_many_fields'
            ELSE 'bad_number' END AS reason,
       if(surplus = 0, bad_number, NULL) AS bad_column,
       line_text
FROM checked
WHERE surplus <> 0 OR bad_number IS NOT NULL
