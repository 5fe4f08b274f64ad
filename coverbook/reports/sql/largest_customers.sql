-- Each region's ten customers with the greatest active premium.
-- uses: customer_dimension, policy_fact
SELECT
    country,
    state_province,
    (row_number() OVER (region ORDER BY active_premium DESC, customer_id))::INT AS place,
    customer_id,
    active_premium,
    active_premium::DOUBLE / (sum(active_premium) OVER region)::DOUBLE AS region_share
FROM (
    SELECT customer_id, sum(premium_amount)::DECIMAL(18, 2) AS active_premium
    FROM policy_fact
    WHERE policy_status = 'ACTIVE'
    GROUP BY customer_id
    HAVING active_premium > 0
)
JOIN customer_dimension USING (customer_id)
WINDOW region AS (PARTITION BY country, state_province)
QUALIFY place <= 10
