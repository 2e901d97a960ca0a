-- The silver addresses with the partition columns last; an empty partition value is null.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM raw_addresses
)
SELECT * EXCLUDE (country, state), nullif(country, '') AS country, nullif(state, '') AS state
FROM typed
