-- The observations whose price differs from the one sent just before.
WITH observations AS (
    SELECT DISTINCT seq, id, currency, sent_at, price
    FROM product_feed
    WHERE id IS NOT NULL AND currency IS NOT NULL AND isfinite(price) AND price > 0
      AND arrived_at <= sent_at + INTERVAL 24 HOUR
)
SELECT seq, id, currency, sent_at,
       lag(price) OVER (PARTITION BY id, currency ORDER BY sent_at, seq) AS old_price,
       price AS new_price
FROM observations
QUALIFY old_price <> new_price
