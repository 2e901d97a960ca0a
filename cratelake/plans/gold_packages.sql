-- Each package once, as the product with the lowest number describes it.
WITH elements AS (
    SELECT id, category, unnest(packages) AS p, generate_subscripts(packages, 1) - 1 AS pos
    FROM raw_products
),
described AS (
    SELECT p.itemNo AS package_id,
           p.subitemNo AS subpackage_id,
           p.name AS name,
           p.measurements.dimensions.width AS width,
           p.measurements.dimensions.height AS height,
           p.measurements.dimensions.length AS length,
           p.measurements.weight.value AS weight,
           p.measurements.volume.value AS volume,
           id,
           pos
    FROM elements
)
SELECT * EXCLUDE (id, pos), 1000 AS stock_quantity
FROM described
QUALIFY row_number() OVER (
    PARTITION BY package_id, subpackage_id
    ORDER BY id NULLS FIRST, pos, name NULLS FIRST, width NULLS FIRST, height NULLS FIRST,
             length NULLS FIRST, weight NULLS FIRST, volume NULLS FIRST
) = 1
