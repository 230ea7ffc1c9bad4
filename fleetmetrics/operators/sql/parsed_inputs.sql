WITH readable_times AS (
    -- Every time or date text of the inputs that has a readable form, with its instant in UTC.
    SELECT text,
           CASE WHEN regexp_matches(trim(text), '(Z|[+-]\d\d:\d\d)$')
                THEN timezone('UTC', TRY_CAST(trim(text) AS TIMESTAMPTZ))
                ELSE TRY_CAST(trim(text) AS TIMESTAMP) END AS instant
    FROM (
        SELECT unnest([rental_start_time, rental_end_time]) AS text FROM rental_transactions
        UNION SELECT unnest([rental_start_time, rental_end_time]) FROM rental_deliveries
        UNION SELECT unnest([expiration_date, last_update_timestamp]) FROM vehicles
        UNION SELECT unnest([driver_license_expiry, creation_date]) FROM users
    )
    WHERE regexp_full_match(
        text,
        ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)? *'
    )
),
parsed_records AS (
    SELECT r.*,
           s.instant AS start_time,
           e.instant AS end_time,
           s.instant::DATE AS rental_date,
           floor(epoch(s.instant))::BIGINT AS start_second,
           floor(epoch(e.instant))::BIGINT AS end_second,
           end_second - start_second AS seconds
    FROM (FROM rental_transactions UNION ALL BY NAME FROM rental_deliveries) r
    LEFT JOIN readable_times s ON s.text = r.rental_start_time
    LEFT JOIN readable_times e ON e.text = r.rental_end_time
),
rentals AS (
    SELECT * EXCLUDE (delivery_id, delivered_at) FROM parsed_records WHERE delivery_id IS NULL
),
deliveries AS (
    SELECT * FROM parsed_records WHERE delivery_id IS NOT NULL
),
newest_deliveries AS (
    SELECT * FROM deliveries
    WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rental_id ORDER BY delivered_at DESC, delivery_id DESC
    ) = 1
),
upload_fields AS (
    -- The data lines of the uploads, with each field as text and as every kind of number.
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
               lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')
           ) AS texts,
           list_transform(
               texts, lambda f: TRY_CAST(regexp_extract(f, '^[+-]?\d+$') AS BIGINT)
           ) AS bigints,
           list_transform(bigints, lambda n: TRY_CAST(n AS INT)) AS ints,
           list_transform(
               texts,
               lambda f: TRY_CAST(
                   regexp_extract(f, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS DOUBLE
               )
           ) AS doubles
    FROM upload_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
