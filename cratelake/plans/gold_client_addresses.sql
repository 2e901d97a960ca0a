-- Every address with a client id, once per active row of that client or once without.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM raw_addresses
),
active AS (
    SELECT * FROM raw_clients WHERE status = 'active'
)
SELECT a.client_id, c.* EXCLUDE (client_id), a.* EXCLUDE (client_id)
FROM typed a LEFT JOIN active c ON c.client_id = a.client_id
WHERE a.client_id IS NOT NULL
