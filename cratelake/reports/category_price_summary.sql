-- Price statistics of the products with packages, per category and currency.
WITH priced AS (
    SELECT *, CASE WHEN isfinite(price) AND price > 0 THEN price::DOUBLE END AS amount
    FROM raw_products WHERE len(packages) > 0
)
SELECT category, currency, count(*) AS product_count, count(amount) AS priced_count,
       min(amount) AS min_price, median(amount) AS median_price, avg(amount) AS mean_price,
       max(amount) AS max_price
FROM priced
GROUP BY ALL
