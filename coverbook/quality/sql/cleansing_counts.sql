-- How many values of each cleansed column were erased, filled in, rewritten or left alone.
-- uses: policies_before_and_after, customers_before_and_after
WITH cells (table_name, column_name, old, new) AS (
    SELECT 'policies_raw', 'policy_status', raw.policy_status::VARCHAR, policy_status::VARCHAR
    FROM policies_before_and_after
    UNION ALL
    SELECT 'policies_raw', 'coverage_details', raw.coverage_details::VARCHAR, coverage_details::VARCHAR
    FROM policies_before_and_after
    UNION ALL
    SELECT 'policies_raw', 'effective_date', raw.effective_date::VARCHAR, effective_date::VARCHAR
    FROM policies_before_and_after
    UNION ALL
    SELECT 'policies_raw', 'end_date', raw.end_date::VARCHAR, end_date::VARCHAR
    FROM policies_before_and_after
    UNION ALL
    SELECT 'policies_raw', 'premium_amount', raw.premium_amount::VARCHAR, premium_amount::VARCHAR
    FROM policies_before_and_after
    UNION ALL
    SELECT 'customers_raw', 'full_name', raw.full_name::VARCHAR, full_name::VARCHAR
    FROM customers_before_and_after
    UNION ALL
    SELECT 'customers_raw', 'gender', raw.gender::VARCHAR, gender::VARCHAR
    FROM customers_before_and_after
    UNION ALL
    SELECT 'customers_raw', 'email', raw.email::VARCHAR, email::VARCHAR
    FROM customers_before_and_after
),
fates AS (
    SELECT
        *,
        CASE
            WHEN old IS NOT NULL AND new IS NULL THEN 'nulled'
            WHEN old IS NULL AND new IS NOT NULL THEN 'filled'
            WHEN column_name = 'premium_amount' AND old LIKE '%nan' THEN 'filled'
            WHEN old <> new THEN 'rewritten'
            ELSE 'unchanged'
        END AS fate
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (fate = 'nulled') AS nulled,
    count(*) FILTER (fate = 'filled') AS filled,
    count(*) FILTER (fate = 'rewritten') AS rewritten,
    count(*) FILTER (fate = 'unchanged') AS unchanged
FROM (
    VALUES
    ('policies_raw', 'policy_status'),
    ('policies_raw', 'coverage_details'),
    ('policies_raw', 'effective_date'),
    ('policies_raw', 'end_date'),
    ('policies_raw', 'premium_amount'),
    ('customers_raw', 'full_name'),
    ('customers_raw', 'gender'),
    ('customers_raw', 'email')
) AS cleansed (table_name, column_name)
LEFT JOIN fates USING (table_name, column_name)
GROUP BY table_name, column_name
