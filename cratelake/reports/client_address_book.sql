-- Each active client's distinct address ids in pages of 100.
WITH active AS (
    SELECT DISTINCT client_id FROM raw_clients WHERE status = 'active' AND client_id IS NOT NULL
),
owned AS (
    SELECT DISTINCT client_id, address_id FROM raw_addresses WHERE address_id IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY address_id) AS position,
           count(address_id) OVER (PARTITION BY client_id) AS address_count
    FROM active LEFT JOIN owned USING (client_id)
)
SELECT client_id, ((position - 1) // 100 + 1)::INT AS page,
       coalesce(list(address_id ORDER BY address_id) FILTER (address_id IS NOT NULL), [])
           AS address_ids,
       address_count
FROM numbered
GROUP BY client_id, page, address_count
