-- The best position of every address, and its source.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM raw_addresses
),
located AS (
    SELECT * FROM typed
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
centres AS (
    SELECT trim(postcode, ' ') AS code, median(lat::DOUBLE) AS y, median(lon::DOUBLE) AS x
    FROM located WHERE code <> '' GROUP BY code
)
SELECT client_id, address_id,
       CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) THEN 'own'
            WHEN abs(coordinates[1]) <= 90 AND abs(coordinates[2]) <= 180
                 AND NOT (coordinates[1] = 0 AND coordinates[2] = 0) THEN 'coordinates'
            WHEN code IS NOT NULL THEN 'postcode' ELSE 'none' END AS source,
       CASE source WHEN 'own' THEN lat WHEN 'coordinates' THEN coordinates[1]
            ELSE y END AS latitude,
       CASE source WHEN 'own' THEN lon WHEN 'coordinates' THEN coordinates[2]
            ELSE x END AS longitude
FROM typed LEFT JOIN centres ON code = trim(postcode, ' ')
