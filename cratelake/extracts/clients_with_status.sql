-- The inactive client rows.
SELECT * FROM raw_clients WHERE status = 'inactive'
