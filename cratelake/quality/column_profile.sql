-- The nulls, blanks, distinct values and longest text of each scalar bronze column.
WITH cells AS (
    SELECT 'raw_clients' AS table_name, *, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_clients)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_addresses' AS table_name, *, true AS present
    FROM (SELECT COLUMNS(* EXCLUDE (coordinates))::VARCHAR FROM raw_addresses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products' AS table_name, *, true AS present
    FROM (SELECT COLUMNS(* EXCLUDE (packages))::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
scalars AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('raw_clients', 'raw_addresses', 'raw_products')
      AND column_name NOT IN ('coordinates', 'packages')
)
SELECT table_name, column_name, count(present) AS row_count,
       count(present) - count(value) AS null_count,
       count(*) FILTER (is_text AND trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (is_text))::INT AS max_length
FROM scalars LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
