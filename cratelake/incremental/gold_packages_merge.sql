-- Each package of the feed as last described, with its old stock or the new opening stock.
WITH sent AS (
    SELECT seq, sent_at, unnest(packages) AS p, generate_subscripts(packages, 1) AS pos
    FROM product_feed
),
latest AS (
    SELECT p.itemNo AS package_id,
           p.subitemNo AS subpackage_id,
           p.name AS name,
           p.measurements.dimensions.width AS width,
           p.measurements.dimensions.height AS height,
           p.measurements.dimensions.length AS length,
           p.measurements.weight.value AS weight,
           p.measurements.volume.value AS volume,
           seq
    FROM sent
    QUALIFY row_number() OVER (
        PARTITION BY p.itemNo, p.subitemNo ORDER BY sent_at DESC NULLS LAST, seq DESC, pos
    ) = 1
),
known AS (
    SELECT DISTINCT p.itemNo AS item, p.subitemNo AS part, true AS known
    FROM (SELECT unnest(packages) AS p FROM raw_products)
)
SELECT l.* EXCLUDE (seq), if(k.known, 1000, 500) AS stock_quantity, seq AS last_seq
FROM latest l LEFT JOIN known k
    ON k.item IS NOT DISTINCT FROM l.package_id AND k.part IS NOT DISTINCT FROM l.subpackage_id
