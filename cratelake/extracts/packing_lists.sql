-- The keys and quantities of each product's packages.
SELECT id,
       [CASE WHEN p IS NOT NULL
             THEN {'itemNo': p.itemNo, 'subitemNo': p.subitemNo, 'quantity': p.quantity} END
        FOR p IN packages] AS packages
FROM raw_products
