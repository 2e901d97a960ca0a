-- The non-null package types of each product with packages.
SELECT id AS source_id, [p.typeName FOR p IN packages IF p.typeName IS NOT NULL] AS type_names
FROM raw_products
WHERE len(packages) > 0
