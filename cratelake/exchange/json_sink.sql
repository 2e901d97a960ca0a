-- The products, unchanged.
SELECT * FROM raw_products
