-- Each package element with its position.
SELECT id, (generate_subscripts(packages, 1) - 1)::INT AS package_pos, unnest(packages) AS package
FROM raw_products
