-- The clients whose newest feed record is active.
WITH newest AS (
    SELECT * FROM client_feed WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, seq DESC
    ) = 1
)
SELECT * EXCLUDE (seq, sent_at, arrived_at), seq AS last_seq FROM newest WHERE status = 'active'
