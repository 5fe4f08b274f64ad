-- The status summary of each of those facts.
-- uses: facts_as_known
SELECT
    policy_status,
    count(*) AS total_policies,
    sum(premium_amount)::DECIMAL(18, 2) AS total_premium_value,
    (
        (2 * sum(premium_amount * 100)::BIGINT + count(premium_amount))
        // nullif(2 * count(premium_amount), 0) * 0.01
    )::DECIMAL(12, 2) AS average_premium,
    count(DISTINCT customer_id) AS distinct_customer_count,
    through
FROM facts_as_known
GROUP BY policy_status, through
