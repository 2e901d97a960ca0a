-- The distinct address records of each UTC hour and state.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM (SELECT DISTINCT * FROM address_feed)
)
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start, state,
       count(*) AS record_count,
       count(*) FILTER (arrived_at > sent_at + INTERVAL 1 HOUR) AS late_count,
       count(*) FILTER (
           (abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)) IS NOT TRUE
       ) AS unlocated_count
FROM typed
WHERE sent_at IS NOT NULL
GROUP BY ALL
