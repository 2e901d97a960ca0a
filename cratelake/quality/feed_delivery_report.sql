-- The distinct records of each feed and day of arrival, by how they came.
WITH deliveries AS (
    SELECT 'client_feed' AS feed, seq, sent_at, arrived_at FROM client_feed
    UNION ALL SELECT 'address_feed', seq, sent_at, arrived_at FROM address_feed
    UNION ALL SELECT 'product_feed', seq, sent_at, arrived_at FROM product_feed
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY feed, seq) AS copies FROM deliveries
)
SELECT feed, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
       count(DISTINCT seq) AS record_count,
       count(DISTINCT seq) FILTER (copies > 1) AS redelivered_count,
       count(DISTINCT seq) FILTER (arrived_at > sent_at + INTERVAL 1 HOUR) AS late_count,
       count(DISTINCT seq) FILTER (arrived_at > sent_at + INTERVAL 24 HOUR) AS too_late_count,
       count(DISTINCT seq) FILTER (sent_at IS NULL) AS untimed_count,
       count(DISTINCT seq) FILTER (sent_at > arrived_at) AS clock_ahead_count
FROM counted
GROUP BY ALL
