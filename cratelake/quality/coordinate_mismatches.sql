-- The located addresses more than 250 metres from the point that was looked up.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM raw_addresses
),
located AS (
    SELECT * FROM typed
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
points AS (
    SELECT client_id, address_id, lat::DOUBLE AS y, lon::DOUBLE AS x,
           coordinates[1] AS a, coordinates[2] AS b
    FROM located WHERE abs(coordinates[1]) <= 90 AND abs(coordinates[2]) <= 180
),
measured AS (
    SELECT *,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(a - y) / 2), 2)
               + cos(radians(y)) * cos(radians(a))
                 * pow(sin(radians(b - x) / 2), 2)
           ))) AS distance_m,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b - y) / 2), 2)
               + cos(radians(y)) * cos(radians(b))
                 * pow(sin(radians(a - x) / 2), 2)
           ))) AS swapped_m
    FROM points
)
SELECT client_id, address_id, distance_m,
       if(abs(b) <= 90 AND swapped_m <= 250, 'swapped', 'apart') AS verdict
FROM measured
WHERE distance_m > 250
