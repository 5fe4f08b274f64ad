-- The enriched rows by day and status.
-- uses: enriched_policies
SELECT
    processing_date,
    policy_status,
    count(*) AS policy_count,
    sum(premium_amount) AS total_premium,
    avg(premium_amount) AS average_premium,
    count(DISTINCT customer_id) AS distinct_customer_count
FROM enriched_policies
GROUP BY ALL
