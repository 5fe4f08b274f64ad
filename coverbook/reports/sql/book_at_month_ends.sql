-- The policies by status at the end of each report month.
-- uses: policy_periods, report_months
SELECT
    month_end,
    policy_status,
    count(*) AS policies,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(premium_amount), 0)::DECIMAL(18, 2) AS total_premium
FROM policy_periods
JOIN report_months
    ON valid_from < month_end + 1 AND (valid_to IS NULL OR valid_to >= month_end + 1)
GROUP BY month_end, policy_status
