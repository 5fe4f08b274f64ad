-- Policy changes by month and type.
-- uses: current_endorsements, current_policies
SELECT
    date_trunc('month', e.effective_date)::DATE AS month_start,
    endorsement_type,
    count(*) AS endorsements,
    count(DISTINCT e.policy_id) AS policies,
    coalesce(sum(premium_change) FILTER (premium_change > 0), 0)::DECIMAL(18, 2) AS premium_added,
    coalesce(-sum(premium_change) FILTER (premium_change < 0), 0)::DECIMAL(18, 2)
        AS premium_removed,
    count(*) FILTER (p.policy_id IS NULL) AS unknown_policy,
    count(*) FILTER (e.effective_date < p.effective_date OR e.effective_date > p.end_date)
        AS outside_term
FROM current_endorsements AS e
LEFT JOIN current_policies AS p ON e.policy_id = p.policy_id
GROUP BY month_start, endorsement_type
