-- Each category's distinct product numbers in pages of 50.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY id) AS position,
           count(*) OVER (PARTITION BY category) AS product_count
    FROM (SELECT DISTINCT category, id FROM raw_products WHERE id IS NOT NULL)
)
SELECT category, ((position - 1) // 50 + 1)::INT AS page, list(id ORDER BY id) AS ids, product_count
FROM numbered
GROUP BY ALL
