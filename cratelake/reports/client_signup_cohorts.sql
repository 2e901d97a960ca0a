-- The clients of each month of first sign-up.
WITH clients AS (
    SELECT date_trunc('month', min(created_at))::DATE AS cohort_month,
           bool_or(status = 'active') AS active,
           client_id IN (SELECT client_id FROM raw_addresses) AS has_address
    FROM raw_clients WHERE client_id IS NOT NULL GROUP BY client_id
),
cohorts AS (
    SELECT cohort_month, count(*) AS client_count, count(*) FILTER (active) AS active_count,
           count(*) FILTER (active AND has_address) AS deliverable_count
    FROM clients GROUP BY cohort_month
)
SELECT *, active_count / client_count AS active_share,
       (SELECT sum(client_count) FROM cohorts e WHERE e.cohort_month <= c.cohort_month)::BIGINT
           AS cumulative_clients
FROM cohorts c
