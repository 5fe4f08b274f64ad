-- The premium for days after the report day. Shares are taken in whole cents, halves up.
-- uses: fact_by_product
WITH running AS (
    SELECT
        product_line,
        premium_amount,
        (premium_amount * 100)::HUGEINT AS cents,
        end_date - effective_date + 1 AS term_days,
        end_date - greatest(effective_date, DATE '2018-01-03') + 1 AS days_left
    FROM fact_by_product
    WHERE policy_status = 'ACTIVE' AND premium_amount IS NOT NULL AND effective_date IS NOT NULL
        AND end_date > DATE '2018-01-02' AND end_date < DATE '9999-12-31'
)
SELECT
    product_line,
    count(*) AS policies,
    sum(premium_amount)::DECIMAL(18, 2) AS written_premium,
    (
        sum((2 * cents * days_left + term_days) // (2 * term_days))::BIGINT * 0.01
    )::DECIMAL(18, 2) AS unearned_premium
FROM running
GROUP BY product_line
