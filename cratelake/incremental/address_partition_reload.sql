-- The distinct address records of each day, and the load that they came with.
WITH records AS (
    SELECT DISTINCT seq, sent_at, arrived_at, address_id,
           arrived_at < TIMESTAMPTZ '2025-01-15 00:00:00+00' AS early
    FROM address_feed
)
SELECT make_timestamp(epoch_us(coalesce(sent_at, arrived_at)))::DATE AS sent_day,
       count(*) AS row_count,
       count(*) FILTER (early) AS first_load_count,
       count(DISTINCT address_id) AS address_count, bool_or(NOT early) AS reloaded
FROM records
GROUP BY ALL
