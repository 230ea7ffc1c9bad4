WITH cells AS (
    SELECT 'rental_transactions' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rental_transactions)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'vehicles', * FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicles)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'locations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM locations)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name AS dataset, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('rental_transactions', 'vehicles', 'locations', 'users')
), counted AS (
    SELECT dataset, column_name, is_text,
           if(NOT is_text AND value = '-0.0', '0.0', value) AS content, count(cells.dataset) AS n
    FROM declared LEFT JOIN cells USING (dataset, column_name) GROUP BY ALL
)
SELECT dataset, column_name, sum(n)::BIGINT AS row_count,
       sum(if(content IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(trim(content, ' ') = '', n, 0))::BIGINT AS blank_count,
       count(content) AS distinct_count,
       max(if(content IS NULL, 0, n)) AS top_value_count,
       min(if(is_text, NULL, content)::DOUBLE) AS min_number,
       max(if(is_text, NULL, content)::DOUBLE) AS max_number,
       max(if(is_text, length(content), NULL))::INT AS max_length
FROM counted GROUP BY ALL
