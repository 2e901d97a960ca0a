-- Per category, the package elements with each kind of flaw.
WITH elements AS (
    SELECT category, p, p.measurements.dimensions AS d, p.measurements.weight AS w,
           p.measurements.volume AS v
    FROM (SELECT category, unnest(packages) AS p FROM raw_products)
),
judged AS (
    SELECT category, p,
           len([x FOR x IN [d.width, d.height, d.length, w.value, v.value]
                IF isfinite(x) AND x > 0]) = 5 AS measured,
           (d.unit = 'cm' AND w.unit = 'kg' AND v.unit = 'l') IS TRUE AS usual_units,
           v.value::DOUBLE * 1000 AS stated,
           d.width::DOUBLE * d.height::DOUBLE * d.length::DOUBLE AS box
    FROM elements
)
SELECT category, count(*) AS package_count,
       count(*) FILTER (coalesce(p.itemNo, '') = '' OR p.subitemNo IS NULL) AS no_key_count,
       count(*) FILTER (coalesce(p.quantity, 0) < 1) AS bad_quantity_count,
       count(*) FILTER (NOT measured) AS bad_measurement_count,
       count(*) FILTER (NOT usual_units) AS other_unit_count,
       count(*) FILTER (
           measured AND usual_units AND NOT stated BETWEEN box / 2 AND box * 2
       ) AS volume_mismatch_count
FROM judged
GROUP BY category
