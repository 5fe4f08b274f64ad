-- The fact by every subset of product line, country and status.
-- uses: fact_by_product, customer_dimension
SELECT
    grouping(product_line, country, policy_status)::INT AS total_level,
    product_line,
    country,
    policy_status,
    count(*) AS policies,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(premium_amount), 0)::DECIMAL(18, 2) AS total_premium
FROM fact_by_product
JOIN customer_dimension USING (customer_id)
GROUP BY CUBE (product_line, country, policy_status)
HAVING count(*) > 0
