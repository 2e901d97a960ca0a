-- The packages with several descriptions. Values are wrapped in lists so that null counts as one.
WITH described AS (
    SELECT p.itemNo AS package_id,
           p.subitemNo AS subpackage_id,
           p.name AS name,
           p.measurements.dimensions.width AS width,
           p.measurements.dimensions.height AS height,
           p.measurements.dimensions.length AS length,
           p.measurements.weight.value AS weight,
           p.measurements.volume.value AS volume
    FROM (SELECT unnest(packages) AS p FROM raw_products)
)
SELECT package_id, subpackage_id, count(*) AS occurrence_count,
       count(DISTINCT (name, width, height, length, weight, volume)) AS variant_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
           CASE WHEN count(DISTINCT [width]) > 1 THEN 'width' END,
           CASE WHEN count(DISTINCT [height]) > 1 THEN 'height' END,
           CASE WHEN count(DISTINCT [length]) > 1 THEN 'length' END,
           CASE WHEN count(DISTINCT [weight]) > 1 THEN 'weight' END,
           CASE WHEN count(DISTINCT [volume]) > 1 THEN 'volume' END
       ) AS conflicting_fields
FROM described
WHERE package_id IS NOT NULL AND subpackage_id IS NOT NULL
GROUP BY package_id, subpackage_id
HAVING variant_count > 1
