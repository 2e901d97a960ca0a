-- The numbers of each size text in centimetres, where the whole text is a size.
WITH matched AS (
    SELECT id, measurement_ensembled_text, regexp_extract(
        replace(lower(measurement_ensembled_text), ',', '.'),
        replace('^ *N(?: *[x×] *N)?(?: *[x×] *N)? *(mm|cm|m|in) *$', 'N', '([0-9]+(?:\.[0-9]+)?)'),
        ['a', 'b', 'c', 'unit']
    ) AS m
    FROM raw_products
),
factors AS (
    SELECT *,
           CASE lower(trim(m.unit, ' '))
               WHEN 'mm' THEN 0.1 WHEN 'cm' THEN 1 WHEN 'm' THEN 100 WHEN 'in' THEN 2.54
           END::DOUBLE AS cm
    FROM matched
)
SELECT id, measurement_ensembled_text,
       CASE WHEN coalesce(trim(measurement_ensembled_text, ' '), '') = '' THEN 'missing'
            WHEN cm IS NULL THEN 'unparsed' ELSE 'parsed' END AS outcome,
       TRY_CAST(m.a AS DOUBLE) * cm AS size_1_cm,
       TRY_CAST(m.b AS DOUBLE) * cm AS size_2_cm,
       TRY_CAST(m.c AS DOUBLE) * cm AS size_3_cm
FROM factors
