-- The address rows that fail a check, with the checks that they fail.
WITH checked AS (
    SELECT * EXCLUDE (y, x), concat_ws(',',
        CASE WHEN coalesce(trim(client_id, ' '), '') = '' THEN 'missing_client_id' END,
        CASE WHEN coalesce(trim(address_id, ' '), '') = '' THEN 'missing_address_id' END,
        CASE WHEN coalesce(trim(house_number, ' '), '') = '' THEN 'missing_house_number' END,
        CASE WHEN (abs(y) <= 90 AND abs(x) <= 180 AND NOT (y = 0 AND x = 0)) IS NOT TRUE
             THEN 'bad_position' END
    ) AS reasons
    FROM (SELECT *, TRY_CAST(lat AS FLOAT) AS y, TRY_CAST(lon AS FLOAT) AS x FROM raw_addresses)
)
SELECT * FROM checked WHERE reasons <> ''
