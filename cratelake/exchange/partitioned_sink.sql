-- All clients; an empty partition value is null.
SELECT * REPLACE (nullif(status, '') AS status) FROM raw_clients
