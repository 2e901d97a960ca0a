-- How each product's last feed record differs from each of its bronze rows.
WITH newest AS (
    SELECT id, price, currency,
           list_sort([json_array(p.itemNo, p.subitemNo, p.quantity)::VARCHAR
                      FOR p IN coalesce(packages, [])]) AS bag
    FROM product_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, seq DESC) = 1
),
landed AS (
    SELECT id, price, currency,
           list_sort([json_array(p.itemNo, p.subitemNo, p.quantity)::VARCHAR
                      FOR p IN coalesce(packages, [])]) AS bag
    FROM raw_products
),
compared AS (
    SELECT n.id,
           CASE WHEN o.id IS NULL THEN 'added'
                WHEN o.price IS DISTINCT FROM n.price OR o.currency IS DISTINCT FROM n.currency
                THEN if(o.bag = n.bag, 'price', 'price_and_packages')
                WHEN o.bag <> n.bag THEN 'packages' END AS change,
           o.price AS old_price, o.currency AS old_currency,
           n.price AS new_price, n.currency AS new_currency
    FROM newest n LEFT JOIN landed o ON o.id = n.id
)
SELECT * FROM compared WHERE change IS NOT NULL
