-- The control totals of the three gold tables.
WITH active AS (
    SELECT * FROM raw_clients WHERE status = 'active'
),
elements AS (
    SELECT id, category, unnest(packages) AS p, generate_subscripts(packages, 1) - 1 AS pos
    FROM raw_products
)
SELECT 'clients_address' AS table_name, count(*) AS row_count,
       count(DISTINCT a.client_id) AS key_count, count(c.client_id) AS control_total
FROM raw_addresses a LEFT JOIN active c ON c.client_id = a.client_id
WHERE a.client_id IS NOT NULL
UNION ALL
SELECT 'products', count(*), count(*), coalesce(sum(len(packages)), 0)::BIGINT
FROM raw_products WHERE len(packages) > 0
UNION ALL
SELECT 'packages', count(*), count(DISTINCT item), 1000 * count(*)
FROM (SELECT DISTINCT p.itemNo AS item, p.subitemNo FROM elements)
