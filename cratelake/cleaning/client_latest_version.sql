-- Each client's latest row, and its number of distinct rows.
SELECT *, count(*) OVER (PARTITION BY client_id) AS version_count
FROM (SELECT DISTINCT * FROM raw_clients WHERE client_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY updated_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
             email DESC NULLS LAST, phone_number DESC NULLS LAST, date_of_birth DESC NULLS LAST,
             gender DESC NULLS LAST, occupation DESC NULLS LAST, created_at DESC NULLS LAST,
             status DESC NULLS LAST
) = 1
