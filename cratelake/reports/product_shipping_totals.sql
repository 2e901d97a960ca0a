-- The boxes, weight and volume of each product with packages.
WITH elements AS (
    SELECT product, id, category, unnest(packages) AS p
    FROM (SELECT *, row_number() OVER () AS product FROM raw_products)
),
factors AS (
    SELECT product, id, CASE WHEN p.quantity >= 1 THEN p.quantity END AS boxes,
           p.measurements.weight.value AS w, p.measurements.volume.value AS v,
           CASE lower(trim(p.measurements.weight.unit, ' '))
               WHEN 'g' THEN 0.001 WHEN 'kg' THEN 1 WHEN 'lb' THEN 0.45359237
           END::DOUBLE AS kg,
           CASE lower(trim(p.measurements.volume.unit, ' '))
               WHEN 'ml' THEN 0.001 WHEN 'l' THEN 1 WHEN 'm3' THEN 1000
           END::DOUBLE AS litres
    FROM elements
),
loads AS (
    SELECT product, id, boxes,
           boxes * CASE WHEN isfinite(w) AND w > 0 THEN w * kg END AS weight,
           boxes * CASE WHEN isfinite(v) AND v > 0 THEN v * litres END AS volume
    FROM factors
)
SELECT id AS source_id, coalesce(sum(boxes), 0)::BIGINT AS parcel_count,
       sum(weight) AS total_weight_kg, sum(volume) AS total_volume_l,
       count(weight + volume) = count(*) AS complete
FROM loads
GROUP BY product, id
