-- Distinct addresses and active clients on four levels of area.
WITH active AS (
    SELECT DISTINCT client_id FROM raw_clients WHERE status = 'active' AND client_id IS NOT NULL
)
SELECT (3 - grouping(country) - grouping(state) - grouping(city_district))::INT AS level,
       country, state, city_district,
       count(DISTINCT address_id) AS address_count,
       count(DISTINCT c.client_id) AS active_client_count,
       count(DISTINCT address_id) FILTER (c.client_id IS NULL) AS unserved_address_count
FROM raw_addresses a LEFT JOIN active c ON c.client_id = a.client_id
WHERE a.client_id IS NOT NULL
GROUP BY ROLLUP (country, state, city_district)
