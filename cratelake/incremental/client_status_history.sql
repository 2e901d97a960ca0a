-- Each client's statuses as consecutive periods.
WITH daily AS (
    SELECT client_id, updated_at, first(status ORDER BY seq DESC) AS status
    FROM client_feed WHERE client_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM daily
    WINDOW by_day AS (PARTITION BY client_id ORDER BY updated_at)
    QUALIFY row_number() OVER by_day = 1 OR status IS DISTINCT FROM lag(status) OVER by_day
)
SELECT client_id, (row_number() OVER by_day)::INT AS version, status, updated_at AS valid_from,
       lead(updated_at) OVER by_day AS valid_to, lead(updated_at) OVER by_day IS NULL AS is_current
FROM starts
WINDOW by_day AS (PARTITION BY client_id ORDER BY updated_at)
