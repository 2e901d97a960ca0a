-- Every address, with its position as numbers.
SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
FROM raw_addresses
