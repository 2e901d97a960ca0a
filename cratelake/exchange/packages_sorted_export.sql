-- The distinct package keys, numbered in order.
WITH pairs AS (
    SELECT DISTINCT p.itemNo AS package_id, p.subitemNo AS subpackage_id
    FROM (SELECT unnest(packages) AS p FROM raw_products)
)
SELECT row_number() OVER (ORDER BY package_id NULLS FIRST, subpackage_id NULLS FIRST) AS position, *
FROM pairs
