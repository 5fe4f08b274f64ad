-- The current policies without a known customer.
-- uses: current_policies
SELECT
    policy_id,
    customer_id,
    policy_status,
    premium_amount,
    CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER' ELSE 'UNKNOWN_CUSTOMER' END AS reason
FROM current_policies
ANTI JOIN customers_raw USING (customer_id)
