-- The rows and the filled values of each silver column.
WITH active AS (
    SELECT * FROM raw_clients WHERE status = 'active'
),
typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM raw_addresses
),
flat AS (
    SELECT 'always' AS product_id, p.name AS name, category, p.typeName AS type_name,
           p.measurements.dimensions.width AS width,
           p.measurements.dimensions.height AS height,
           p.measurements.dimensions.length AS length,
           p.measurements.weight.value AS weight,
           p.measurements.volume.value AS volume,
           p.quantity AS package_quantity, price, currency, url, 'always' AS product_components
    FROM (SELECT category, price, currency, url, unnest(packages) AS p FROM raw_products)
)
SELECT table_name, column_name, row_count, filled_count FROM (
    SELECT 'clients' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM active
    UNION ALL BY NAME
    SELECT 'addresses' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM typed
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM flat
) UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
