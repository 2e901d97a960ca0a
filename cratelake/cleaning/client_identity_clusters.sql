-- The least id that shared contacts lead to from each client id, by passing labels along links.
WITH RECURSIVE contacts AS (
    SELECT client_id, lower(trim(email, ' ')) AS contact FROM raw_clients WHERE email LIKE '%@%'
    UNION
    SELECT client_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM raw_clients WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
),
edges AS (
    SELECT a.client_id AS src, b.client_id AS dst FROM contacts a JOIN contacts b USING (contact)
),
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT client_id, client_id FROM raw_clients WHERE client_id IS NOT NULL
    UNION ALL
    SELECT e.dst, min(l.label)
    FROM labels l JOIN edges e ON e.src = l.node JOIN recurring.labels known ON known.node = e.dst
    WHERE l.label < known.label
    GROUP BY e.dst
)
SELECT node AS client_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size
FROM labels
