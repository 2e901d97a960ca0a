-- The client ids that do not join one active client to at least one address.
WITH clients AS (
    SELECT client_id, count(*) AS total, count(*) FILTER (status = 'active') AS active
    FROM raw_clients GROUP BY client_id
),
owners AS (
    SELECT client_id, count(*) AS owned FROM raw_addresses GROUP BY client_id
),
counted AS (
    SELECT client_id, coalesce(total, 0) AS client_rows, coalesce(active, 0) AS active_rows,
           coalesce(owned, 0) AS address_rows
    FROM clients FULL JOIN owners USING (client_id)
)
SELECT client_id,
       CASE WHEN address_rows > 0 AND client_rows = 0 THEN 'unknown_client'
            WHEN address_rows > 0 AND active_rows = 0 THEN 'no_active_client'
            WHEN address_rows > 0 AND active_rows > 1 THEN 'multiplies'
            WHEN address_rows = 0 AND active_rows > 0 THEN 'no_address' END AS issue,
       client_rows, active_rows, address_rows
FROM counted
WHERE client_id IS NOT NULL AND issue IS NOT NULL
