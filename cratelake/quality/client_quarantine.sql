-- The client rows that fail a check, with the checks that they fail.
WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN coalesce(trim(client_id, ' '), '') = '' THEN 'missing_client_id' END,
        CASE WHEN coalesce(trim(first_name, ' '), '') = '' THEN 'missing_first_name' END,
        CASE WHEN coalesce(trim(last_name, ' '), '') = '' THEN 'missing_last_name' END,
        CASE WHEN trim(client_id, ' ') <> '' AND count(*) OVER (PARTITION BY client_id) > 1
             THEN 'repeated_client_id' END,
        CASE WHEN date_of_birth > created_at THEN 'born_after_created' END,
        CASE WHEN updated_at < created_at THEN 'updated_before_created' END
    ) AS reasons
    FROM raw_clients
)
SELECT * FROM checked WHERE reasons <> ''
