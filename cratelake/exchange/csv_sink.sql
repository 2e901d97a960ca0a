-- The flat address columns; text that equals the null marker comes back as null.
SELECT nullif(COLUMNS(* EXCLUDE (coordinates)), 'NULL') FROM raw_addresses
