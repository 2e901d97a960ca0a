-- The best commoner spelling of each road. DuckDB measures edits in bytes, so each pair's
-- characters are first replaced by one-byte stand-ins.
WITH normalised AS (
    SELECT
        regexp_replace(trim(lower(nfc_normalize(postcode)), ' '), ' +', ' ', 'g') AS postcode,
        regexp_replace(trim(lower(nfc_normalize(road)), ' '), ' +', ' ', 'g') AS road
    FROM raw_addresses
),
spellings AS (
    SELECT postcode, road, count(*) AS row_count
    FROM normalised WHERE postcode <> '' AND road <> '' GROUP BY ALL
),
pairs AS (
    SELECT a.*, b.road AS suggested_road, b.row_count AS suggested_count,
           list_distinct(string_split(a.road || b.road, '')) AS alphabet
    FROM spellings a JOIN spellings b ON b.postcode = a.postcode AND b.row_count > a.row_count
    WHERE abs(length(a.road) - length(b.road)) <= 2
),
measured AS (
    SELECT * EXCLUDE (alphabet), levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(road, '')], ''),
        array_to_string(
            [chr(list_position(alphabet, c)) FOR c IN string_split(suggested_road, '')], ''
        )
    )::INT AS distance
    FROM pairs
)
SELECT * FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY postcode, road ORDER BY distance, suggested_count DESC, suggested_road
) = 1
