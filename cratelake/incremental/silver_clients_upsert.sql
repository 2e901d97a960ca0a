-- The active clients after each client's newest feed record that is not stale.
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
)
SELECT *, NULL::BIGINT AS last_seq
FROM raw_clients ANTI JOIN fresh USING (client_id)
WHERE status = 'active'
UNION ALL
SELECT * EXCLUDE (seq, sent_at, arrived_at), seq FROM fresh WHERE status = 'active'
