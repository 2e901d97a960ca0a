-- The dense grid cells and their areas, by passing the least cell along touching cells.
WITH RECURSIVE typed AS (
    SELECT * REPLACE (TRY_CAST(lat AS FLOAT) AS lat, TRY_CAST(lon AS FLOAT) AS lon)
    FROM raw_addresses
),
located AS (
    SELECT * FROM typed
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
cells AS (
    SELECT [floor(lat * 1024)::INT, floor(lon * 1024)::INT] AS cell, count(*) AS address_count
    FROM located GROUP BY cell HAVING count(*) >= 3
),
edges AS (
    SELECT cell AS src,
           unnest([[cell[1] + step // 3 - 1, cell[2] + step % 3 - 1]
                   FOR step IN range(9)])::INT[] AS dst
    FROM cells
),
labels(node, label) USING KEY (node) AS (
    SELECT cell, cell FROM cells
    UNION ALL
    SELECT e.dst, min(l.label)
    FROM labels l JOIN edges e ON e.src = l.node JOIN recurring.labels known ON known.node = e.dst
    WHERE l.label < known.label
    GROUP BY e.dst
)
SELECT cell[1] AS cell_y, cell[2] AS cell_x, address_count, label[1] AS area_y, label[2] AS area_x,
       count(*) OVER (PARTITION BY label) AS area_cells,
       (sum(address_count) OVER (PARTITION BY label))::BIGINT AS area_addresses
FROM cells JOIN labels ON node = cell
