-- Every product row in order.
SELECT category, name, id, currency, price FROM raw_products ORDER BY ALL NULLS FIRST
