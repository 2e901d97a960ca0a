-- A full rebuild of the gold client addresses from bronze with both feeds applied.
WITH newest AS (
    SELECT * FROM client_feed WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, seq DESC
    ) = 1
),
fresh AS (
    SELECT * FROM newest n
    WHERE NOT EXISTS (
        FROM raw_clients r
        WHERE r.client_id = n.client_id AND r.updated_at > coalesce(n.updated_at, DATE '-infinity')
    )
),
clients AS (
    SELECT * FROM raw_clients ANTI JOIN fresh USING (client_id)
    UNION ALL
    SELECT * EXCLUDE (seq, sent_at, arrived_at) FROM fresh
),
moved AS (
    SELECT * FROM address_feed WHERE address_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY address_id ORDER BY sent_at DESC NULLS LAST, seq DESC
    ) = 1
),
addresses AS (
    SELECT * FROM raw_addresses ANTI JOIN moved USING (address_id)
    UNION ALL
    SELECT * EXCLUDE (seq, sent_at, arrived_at) FROM moved
),
typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM addresses
)
SELECT a.client_id, c.* EXCLUDE (client_id), a.* EXCLUDE (client_id)
FROM typed a LEFT JOIN clients c ON c.client_id = a.client_id AND c.status = 'active'
WHERE a.client_id IS NOT NULL
