-- The addresses, unchanged.
SELECT * FROM raw_addresses
