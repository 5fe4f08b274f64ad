-- How much of each payment goes to each installment, oldest first, and what is left over.
-- uses: current_schedules, current_payments
WITH dues AS (
    SELECT
        *,
        sum(amount_due) OVER (PARTITION BY policy_id ORDER BY due_date, schedule_id) AS owed
    FROM current_schedules
    WHERE amount_due > 0
),
receipts AS (
    SELECT
        policy_id,
        payment_id,
        amount,
        sum(amount) OVER (PARTITION BY policy_id ORDER BY paid_at, payment_id) AS paid
    FROM current_payments
    WHERE payment_status = 'SETTLED' AND amount > 0
)
SELECT
    policy_id,
    payment_id,
    schedule_id,
    (least(paid, owed) - greatest(paid - amount, owed - amount_due))::DECIMAL(12, 2) AS allocated
FROM receipts
JOIN dues USING (policy_id)
WHERE paid - amount < owed AND owed - amount_due < paid
UNION ALL
SELECT policy_id, payment_id, NULL, least(amount, paid - coalesce(owed, 0))::DECIMAL(12, 2)
FROM receipts
LEFT JOIN (SELECT policy_id, max(owed) AS owed FROM dues GROUP BY policy_id) USING (policy_id)
WHERE paid > coalesce(owed, 0)
