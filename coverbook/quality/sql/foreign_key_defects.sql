-- Null and dangling values of each foreign key between the raw tables.
WITH links (child_table, child_column, value, is_known) AS (
    SELECT 'policies_raw', 'customer_id', customer_id,
        customer_id IN (SELECT customer_id FROM customers_raw)
    FROM policies_raw
    UNION ALL
    SELECT 'policies_raw', 'coverage_id', coverage_id,
        coverage_id IN (SELECT coverage_id FROM coverages_raw)
    FROM policies_raw
    UNION ALL
    SELECT 'payments_raw', 'schedule_id', schedule_id,
        schedule_id IN (SELECT schedule_id FROM schedules_raw)
    FROM payments_raw
    UNION ALL
    SELECT 'schedules_raw', 'policy_id', policy_id,
        policy_id IN (SELECT policy_id FROM policies_raw)
    FROM schedules_raw
    UNION ALL
    SELECT 'payments_raw', 'policy_id', policy_id,
        policy_id IN (SELECT policy_id FROM policies_raw)
    FROM payments_raw
    UNION ALL
    SELECT 'endorsements_raw', 'policy_id', policy_id,
        policy_id IN (SELECT policy_id FROM policies_raw)
    FROM endorsements_raw
    UNION ALL
    SELECT 'endorsements_raw', 'prior_policy_id', prior_policy_id,
        prior_policy_id IN (SELECT policy_id FROM policies_raw)
    FROM endorsements_raw
)
SELECT
    child_table,
    child_column,
    count(links.child_table) AS child_rows,
    count(links.child_table) - count(value) AS null_rows,
    count(value) FILTER (is_known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (is_known IS NOT TRUE) AS orphan_keys
FROM (
    VALUES
    ('policies_raw', 'customer_id'),
    ('policies_raw', 'coverage_id'),
    ('payments_raw', 'schedule_id'),
    ('schedules_raw', 'policy_id'),
    ('payments_raw', 'policy_id'),
    ('endorsements_raw', 'policy_id'),
    ('endorsements_raw', 'prior_policy_id')
) AS foreign_keys (child_table, child_column)
LEFT JOIN links USING (child_table, child_column)
GROUP BY child_table, child_column
