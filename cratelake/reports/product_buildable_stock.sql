-- The units of each product that a stock of 1000 per package allows, and the limiting package.
WITH elements AS (
    SELECT product, id, category, unnest(packages) AS p
    FROM (SELECT *, row_number() OVER () AS product FROM raw_products)
),
needs AS (
    SELECT product, id, p.itemNo AS package_id, p.subitemNo AS subpackage_id,
           sum(p.quantity)::BIGINT AS need
    FROM elements
    WHERE p.itemNo IS NOT NULL AND p.subitemNo IS NOT NULL AND p.quantity >= 1
    GROUP BY ALL
)
SELECT id AS source_id, 1000 // need AS buildable_units, package_id, subpackage_id,
       need AS needed_quantity
FROM needs
QUALIFY row_number() OVER (
    PARTITION BY product ORDER BY 1000 // need, package_id, subpackage_id
) = 1
