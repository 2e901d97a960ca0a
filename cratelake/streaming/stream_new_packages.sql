-- The packages of the feed that no bronze product lists.
WITH seen AS (
    SELECT seq, arrived_at, p.itemNo AS package_id, p.subitemNo AS subpackage_id
    FROM (SELECT seq, arrived_at, unnest(packages) AS p FROM product_feed)
),
known AS (
    SELECT p.itemNo AS package_id, p.subitemNo AS subpackage_id
    FROM (SELECT unnest(packages) AS p FROM raw_products)
)
SELECT package_id, subpackage_id, min(arrived_at) AS first_seen_at, max(arrived_at) AS last_seen_at,
       count(DISTINCT seq) AS record_count
FROM seen ANTI JOIN known USING (package_id, subpackage_id)
WHERE package_id IS NOT NULL AND subpackage_id IS NOT NULL
GROUP BY ALL
