-- The products, boxes and categories of each package.
WITH elements AS (
    SELECT product, id, category, unnest(packages) AS p
    FROM (SELECT *, row_number() OVER () AS product FROM raw_products)
)
SELECT p.itemNo AS package_id, p.subitemNo AS subpackage_id,
       count(DISTINCT product) AS product_count,
       sum(if(p.quantity > 0, p.quantity, 0))::BIGINT AS total_quantity,
       count(DISTINCT nullif(category, '')) AS category_count
FROM elements
WHERE p.itemNo IS NOT NULL AND p.subitemNo IS NOT NULL
GROUP BY ALL
