-- Each customer's holdings, payments and policy changes.
-- uses: customer_dimension, policy_fact, current_payments, current_endorsements
WITH holdings AS (
    SELECT
        customer_id,
        full_name,
        count(policy_id) AS policies,
        count(*) FILTER (policy_status = 'ACTIVE') AS active_policies,
        count(*) FILTER (policy_status = 'LAPSED') AS lapsed_policies,
        coalesce(sum(premium_amount) FILTER (policy_status = 'ACTIVE'), 0)::DECIMAL(18, 2)
            AS active_premium,
        min(effective_date) AS first_effective_date
    FROM customer_dimension
    LEFT JOIN policy_fact USING (customer_id)
    GROUP BY customer_id, full_name
),
paid AS (
    SELECT customer_id, sum(amount) AS amount, max(paid_at) AS last_paid_at
    FROM current_payments
    JOIN policy_fact USING (policy_id)
    WHERE payment_status = 'SETTLED'
    GROUP BY customer_id
),
changed AS (
    SELECT customer_id, count(*) AS changes
    FROM current_endorsements
    JOIN policy_fact USING (policy_id)
    GROUP BY customer_id
)
SELECT
    holdings.*,
    coalesce(amount, 0)::DECIMAL(18, 2) AS total_paid,
    last_paid_at,
    coalesce(changes, 0) AS endorsements
FROM holdings
LEFT JOIN paid USING (customer_id)
LEFT JOIN changed USING (customer_id)
