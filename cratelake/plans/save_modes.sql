-- The rows that are stored after each of five writes.
WITH steps(step, mode, outcome, origins) AS (
    VALUES (1, 'error', 'written', ['raw']),
           (2, 'append', 'written', ['raw', 'feed']),
           (3, 'ignore', 'skipped', ['raw', 'feed']),
           (4, 'error', 'failed', ['raw', 'feed']),
           (5, 'overwrite', 'written', ['feed'])
),
written AS (
    SELECT 'raw' AS origin, status FROM raw_clients
    UNION ALL
    SELECT 'feed', status FROM client_feed
)
SELECT step, mode, outcome, count(origin) AS row_count,
       count(*) FILTER (status = 'active') AS active_count
FROM steps LEFT JOIN written ON list_contains(origins, origin)
GROUP BY ALL
