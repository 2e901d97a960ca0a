-- Each stop's three nearest stops within 250 metres, which is under 0.003 degrees of latitude.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM raw_addresses
),
located AS (
    SELECT * FROM typed
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
stops AS (
    SELECT DISTINCT lat, lon, lat::DOUBLE AS y, lon::DOUBLE AS x FROM located
),
pairs AS (
    SELECT a.lat, a.lon, b.lat AS neighbor_lat, b.lon AS neighbor_lon,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.y - a.y) / 2), 2)
               + cos(radians(a.y)) * cos(radians(b.y))
                 * pow(sin(radians(b.x - a.x) / 2), 2)
           ))) AS distance_m
    FROM stops a JOIN stops b ON b.y BETWEEN a.y - 0.003 AND a.y + 0.003
    WHERE a.lat <> b.lat OR a.lon <> b.lon
)
SELECT lat, lon,
       (row_number() OVER (
           PARTITION BY lat, lon ORDER BY distance_m, neighbor_lat, neighbor_lon
       ))::INT AS neighbor_rank,
       neighbor_lat, neighbor_lon, distance_m
FROM pairs
WHERE distance_m <= 250
QUALIFY neighbor_rank <= 3
