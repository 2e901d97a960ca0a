-- Each postcode's median position, and the distances of its addresses from there.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM raw_addresses
),
located AS (
    SELECT * FROM typed
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
points AS (
    SELECT trim(postcode, ' ') AS code, lat::DOUBLE AS y, lon::DOUBLE AS x
    FROM located WHERE code <> ''
),
centres AS (
    SELECT code, median(y) AS centre_lat, median(x) AS centre_lon, count(*) AS total
    FROM points GROUP BY code
),
measured AS (
    SELECT *, 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(y - centre_lat) / 2), 2)
        + cos(radians(centre_lat)) * cos(radians(y))
          * pow(sin(radians(x - centre_lon) / 2), 2)
    ))) AS metres
    FROM points JOIN centres USING (code)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY metres) AS place FROM measured
)
SELECT code AS postcode, count(*) AS address_count, centre_lat, centre_lon,
       min(metres) FILTER (10 * place >= 9 * total) AS radius_m, max(metres) AS farthest_m
FROM ranked
GROUP BY ALL
