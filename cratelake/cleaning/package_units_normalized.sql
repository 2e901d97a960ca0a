-- Each package element in centimetres, kilograms and litres.
WITH elements AS (
    SELECT id, category, unnest(packages) AS p, generate_subscripts(packages, 1) - 1 AS pos
    FROM raw_products
),
factors AS (
    SELECT *, p.measurements.dimensions AS d, p.measurements.weight AS w,
           p.measurements.volume AS v,
           CASE lower(trim(p.measurements.dimensions.unit, ' '))
               WHEN 'mm' THEN 0.1 WHEN 'cm' THEN 1 WHEN 'm' THEN 100 WHEN 'in' THEN 2.54
           END::DOUBLE AS cm,
           CASE lower(trim(p.measurements.weight.unit, ' '))
               WHEN 'g' THEN 0.001 WHEN 'kg' THEN 1 WHEN 'lb' THEN 0.45359237
           END::DOUBLE AS kg,
           CASE lower(trim(p.measurements.volume.unit, ' '))
               WHEN 'ml' THEN 0.001 WHEN 'l' THEN 1 WHEN 'm3' THEN 1000
           END::DOUBLE AS litres
    FROM elements
)
SELECT id AS source_id, pos::INT AS package_pos, p.itemNo AS package_id,
       p.subitemNo AS subpackage_id,
       CASE WHEN isfinite(d.width) AND d.width > 0 THEN d.width * cm END AS width_cm,
       CASE WHEN isfinite(d.height) AND d.height > 0 THEN d.height * cm END AS height_cm,
       CASE WHEN isfinite(d.length) AND d.length > 0 THEN d.length * cm END AS length_cm,
       CASE WHEN isfinite(w.value) AND w.value > 0 THEN w.value * kg END AS weight_kg,
       CASE WHEN isfinite(v.value) AND v.value > 0 THEN v.value * litres END AS volume_l
FROM factors
