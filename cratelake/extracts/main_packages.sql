-- The fields of each product's first package.
SELECT id, p.itemNo AS package_id, p.subitemNo AS subpackage_id, p.quantity AS package_quantity,
       p.name AS name, p.typeName AS type_name,
       p.measurements.dimensions.width AS width, p.measurements.dimensions.height AS height,
       p.measurements.dimensions.length AS length, p.measurements.dimensions.unit AS dimension_unit,
       p.measurements.weight.value AS weight, p.measurements.weight.unit AS weight_unit,
       p.measurements.volume.value AS volume, p.measurements.volume.unit AS volume_unit
FROM (SELECT id, packages[1] AS p FROM raw_products)
