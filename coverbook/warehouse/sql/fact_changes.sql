-- The policies that differ between the fact at the previous quarter's end and the current one.
-- uses: facts_as_known, policy_fact
SELECT
    policy_id,
    CASE
        WHEN o.policy_id IS NULL THEN 'ADDED'
        WHEN n.policy_id IS NULL THEN 'REMOVED'
        ELSE 'CHANGED'
    END AS change_type,
    list_filter(
        [
            CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
            CASE WHEN o.coverage_id IS DISTINCT FROM n.coverage_id THEN 'coverage_id' END,
            CASE WHEN o.policy_status IS DISTINCT FROM n.policy_status THEN 'policy_status' END,
            CASE WHEN o.premium_amount IS DISTINCT FROM n.premium_amount THEN 'premium_amount' END,
            CASE WHEN o.effective_date IS DISTINCT FROM n.effective_date THEN 'effective_date' END,
            CASE WHEN o.end_date IS DISTINCT FROM n.end_date THEN 'end_date' END
        ],
        lambda name: name IS NOT NULL AND o.policy_id = n.policy_id
    ) AS changed_columns,
    o.policy_status AS old_status,
    n.policy_status AS new_status,
    o.premium_amount AS old_premium,
    n.premium_amount AS new_premium
FROM (SELECT * FROM facts_as_known WHERE through = DATE '2017-09-30') AS o
FULL JOIN policy_fact AS n USING (policy_id)
WHERE change_type <> 'CHANGED' OR len(changed_columns) > 0
