-- Each payment with the version of its policy that was in force.
-- uses: current_payments, policy_periods
SELECT
    payment_id,
    p.policy_id,
    paid_at,
    amount,
    payment_status,
    version_no,
    policy_status,
    premium_amount
FROM current_payments AS p
LEFT JOIN policy_periods AS h
    ON p.policy_id = h.policy_id
    AND valid_from <= paid_at
    AND paid_at < coalesce(valid_to, 'infinity')
