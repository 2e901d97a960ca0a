-- The least product number that shared packages lead to, by passing labels along links.
WITH RECURSIVE uses AS (
    SELECT DISTINCT id, p.itemNo AS item, p.subitemNo AS part
    FROM (SELECT id, unnest(packages) AS p FROM raw_products)
    WHERE id IS NOT NULL AND p.itemNo <> '' AND p.subitemNo IS NOT NULL
),
edges AS (
    SELECT a.id AS src, b.id AS dst FROM uses a JOIN uses b USING (item, part)
),
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT id, id FROM raw_products WHERE id IS NOT NULL
    UNION ALL
    SELECT e.dst, min(l.label)
    FROM labels l JOIN edges e ON e.src = l.node JOIN recurring.labels known ON known.node = e.dst
    WHERE l.label < known.label
    GROUP BY e.dst
),
stocked AS (
    SELECT label, count(DISTINCT (item, part)) AS packages
    FROM labels JOIN uses ON id = node GROUP BY label
)
SELECT node AS id, label AS family_id, count(*) OVER (PARTITION BY label) AS family_size,
       coalesce(packages, 0) AS package_count
FROM labels LEFT JOIN stocked USING (label)
