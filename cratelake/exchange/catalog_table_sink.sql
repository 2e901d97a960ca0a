-- The active clients, unchanged.
SELECT * FROM raw_clients WHERE status = 'active'
