-- The product feed, unchanged.
SELECT * FROM product_feed
