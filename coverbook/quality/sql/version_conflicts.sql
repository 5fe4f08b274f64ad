-- Update times at which a policy has valid rows that disagree.
-- uses: valid_policies, current_policies
SELECT
    policy_id,
    v.update_timestamp,
    count(*) AS row_count,
    count(DISTINCT (
        v.customer_id, v.coverage_id, v.policy_status, v.coverage_details,
        v.effective_date, v.end_date, v.premium_amount
    )) AS variants,
    bool_or(v.update_timestamp IS NOT DISTINCT FROM kept.update_timestamp) AS is_newest
FROM valid_policies AS v
JOIN current_policies AS kept USING (policy_id)
GROUP BY policy_id, v.update_timestamp
HAVING variants > 1
