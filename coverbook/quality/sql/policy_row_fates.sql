-- Every raw policy row and its premium under one of four fates.
-- uses: quarantined_policies, valid_policies, current_policies, orphaned_policies
WITH fates AS (
    SELECT 'QUARANTINED' AS fate, premium_amount FROM quarantined_policies
    UNION ALL
    SELECT 'SUPERSEDED', premium_amount
    FROM (SELECT * FROM valid_policies EXCEPT ALL SELECT * FROM current_policies)
    UNION ALL
    SELECT 'NO_CUSTOMER', premium_amount FROM orphaned_policies
    UNION ALL
    SELECT 'LOADED', premium_amount
    FROM current_policies
    WHERE customer_id IN (SELECT customer_id FROM customers_raw)
),
priced AS (
    SELECT fate, TRY_CAST(premium_amount::VARCHAR AS DECIMAL(12, 2)) AS premium FROM fates
)
SELECT
    fate,
    count(priced.fate) AS row_count,
    coalesce(sum(premium), 0)::DECIMAL(20, 2) AS premium_total,
    count(priced.fate) - count(premium) AS unusable_premiums
FROM (VALUES ('QUARANTINED'), ('SUPERSEDED'), ('NO_CUSTOMER'), ('LOADED')) AS all_fates (fate)
LEFT JOIN priced USING (fate)
GROUP BY fate
