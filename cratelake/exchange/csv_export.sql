-- The active clients, with empty text as null.
SELECT * REPLACE (
    nullif(client_id, '') AS client_id,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email, '') AS email,
    nullif(phone_number, '') AS phone_number,
    nullif(gender, '') AS gender,
    nullif(occupation, '') AS occupation
)
FROM raw_clients
WHERE status = 'active'
