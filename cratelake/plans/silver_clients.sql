-- The client rows whose status is exactly 'active'.
SELECT * FROM raw_clients WHERE status = 'active'
