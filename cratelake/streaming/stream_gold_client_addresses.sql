-- Each distinct address record with a client id, joined to the active clients.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM (SELECT DISTINCT * FROM address_feed)
),
active AS (
    SELECT * FROM raw_clients WHERE status = 'active'
)
SELECT a.seq, a.client_id, c.* EXCLUDE (client_id),
       a.* EXCLUDE (seq, sent_at, arrived_at, client_id)
FROM typed a LEFT JOIN active c ON c.client_id = a.client_id
WHERE a.client_id IS NOT NULL
