-- How many expired policies were renewed, by month and product line.
-- uses: fact_by_product, renewal_links
SELECT
    date_trunc('month', end_date)::DATE AS end_month,
    product_line,
    count(*) AS expired_policies,
    count(*) FILTER (is_renewed) AS renewed_policies,
    renewed_policies / expired_policies AS retention_rate,
    coalesce(sum(premium_amount) FILTER (NOT is_renewed), 0)::DECIMAL(18, 2) AS lost_premium
FROM (
    SELECT *, policy_id IN (SELECT prior_policy_id FROM renewal_links) AS is_renewed
    FROM fact_by_product
    WHERE policy_status = 'EXPIRED' AND end_date IS NOT NULL
)
GROUP BY end_month, product_line
