-- The raw rows of each table and drop that do and don't belong to former customers.
-- uses: current_policies
WITH former AS (
    SELECT customer_id
    FROM current_policies
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(*) = count(*) FILTER (
        policy_status IN ('EXPIRED', 'LAPSED', 'CANCELLED') AND end_date < DATE '2016-01-01'
    )
),
theirs AS (SELECT policy_id FROM current_policies JOIN former USING (customer_id)),
raw_rows (table_name, extract_date, customer_id, policy_id) AS (
    SELECT 'policies_raw', extract_date, customer_id, policy_id FROM policies_raw
    UNION ALL
    SELECT 'customers_raw', extract_date, customer_id, NULL FROM customers_raw
    UNION ALL
    SELECT 'schedules_raw', extract_date, NULL, policy_id FROM schedules_raw
    UNION ALL
    SELECT 'payments_raw', extract_date, NULL, policy_id FROM payments_raw
    UNION ALL
    SELECT 'endorsements_raw', extract_date, NULL, policy_id FROM endorsements_raw
)
SELECT
    table_name,
    extract_date,
    count(*) FILTER (customer_id IN (FROM former) OR policy_id IN (FROM theirs)) AS erased_rows,
    count(*) - count(*) FILTER (customer_id IN (FROM former) OR policy_id IN (FROM theirs))
        AS kept_rows
FROM raw_rows
GROUP BY table_name, extract_date
