-- Days of cover and the premium that they earn, by month and product line.
-- uses: fact_by_product, report_months
SELECT
    month_start,
    product_line,
    count(*) AS policies,
    sum(covered)::BIGINT AS exposure_days,
    sum(premium_amount::DOUBLE * covered / (end_date - effective_date + 1)) AS earned_premium
FROM (
    SELECT *, least(end_date, month_end) - greatest(effective_date, month_start) + 1 AS covered
    FROM fact_by_product
    JOIN report_months ON effective_date <= month_end AND end_date >= month_start
    WHERE policy_status IN ('ACTIVE', 'EXPIRED')
        AND premium_amount IS NOT NULL
        AND end_date <> DATE '9999-12-31'
)
GROUP BY month_start, product_line
