-- The address rows with both keys.
SELECT * FROM raw_addresses WHERE client_id IS NOT NULL AND address_id IS NOT NULL
