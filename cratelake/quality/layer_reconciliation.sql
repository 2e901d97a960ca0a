-- The fate of every bronze row, and the gold rows that it appears in.
WITH clients AS (
    SELECT *, (SELECT count(*) FROM raw_addresses a WHERE a.client_id = c.client_id) AS n
    FROM raw_clients c
),
addresses AS (
    SELECT *, (
        SELECT count(*) FROM raw_clients c WHERE c.client_id = a.client_id AND status = 'active'
    ) AS n
    FROM raw_addresses a
),
judged AS (
    SELECT 'clients' AS dataset,
           CASE WHEN status IS DISTINCT FROM 'active' THEN 'not_active'
                WHEN client_id IS NULL THEN 'no_key'
                WHEN n = 0 THEN 'no_address' ELSE 'published' END AS fate,
           if(status = 'active', n, 0) AS gold
    FROM clients
    UNION ALL
    SELECT 'addresses',
           CASE WHEN client_id IS NULL THEN 'no_key' WHEN n = 0 THEN 'no_active_client'
                WHEN n = 1 THEN 'one_client' ELSE 'multiplied' END,
           if(client_id IS NULL, 0, greatest(n, 1))
    FROM addresses
    UNION ALL
    SELECT 'products', if(len(packages) > 0, 'published', 'no_packages'),
           if(len(packages) > 0, 1, 0)
    FROM raw_products
),
fates(dataset, fate) AS (
    SELECT 'clients', unnest(['not_active', 'no_key', 'no_address', 'published'])
    UNION ALL SELECT 'addresses', unnest(['no_key', 'no_active_client', 'one_client', 'multiplied'])
    UNION ALL SELECT 'products', unnest(['no_packages', 'published'])
)
SELECT dataset, fate, count(gold) AS input_rows, coalesce(sum(gold), 0)::BIGINT AS gold_rows
FROM fates LEFT JOIN judged USING (dataset, fate)
GROUP BY ALL
