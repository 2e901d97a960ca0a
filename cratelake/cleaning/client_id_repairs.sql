-- The unknown owner ids with exactly one client id that differs only in case and padding.
WITH unknown AS (
    SELECT client_id, count(*) AS address_rows
    FROM raw_addresses ANTI JOIN raw_clients USING (client_id)
    WHERE trim(client_id, ' ') <> ''
    GROUP BY client_id
)
SELECT u.client_id, min(c.client_id) AS suggested_id, address_rows
FROM unknown u JOIN raw_clients c ON lower(trim(c.client_id, ' ')) = lower(trim(u.client_id, ' '))
GROUP BY u.client_id, address_rows
HAVING count(DISTINCT c.client_id) = 1
