-- Policies, customers, new customers and premium by quarter, product line and status.
-- uses: fact_by_product
SELECT
    quarter_start,
    product_line,
    policy_status,
    count(*) AS enrollments,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (date_trunc('quarter', first_day) = quarter_start)
        AS new_customers,
    coalesce(sum(premium_amount), 0)::DECIMAL(18, 2) AS total_premium
FROM (
    SELECT
        *,
        date_trunc('quarter', effective_date)::DATE AS quarter_start,
        min(effective_date) OVER (PARTITION BY customer_id) AS first_day
    FROM fact_by_product
)
GROUP BY quarter_start, product_line, policy_status
