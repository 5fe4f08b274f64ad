-- Premiums due and paid, with each policy's running balance.
-- uses: current_schedules, current_payments
WITH entries (policy_id, entry_type, entry_id, entry_date, amount) AS (
    SELECT policy_id, 'DUE', schedule_id, due_date, amount_due FROM current_schedules
    UNION ALL
    SELECT policy_id, 'PAYMENT', payment_id, paid_at::DATE, -amount
    FROM current_payments
    WHERE payment_status = 'SETTLED'
)
SELECT
    *,
    (
        sum(amount) OVER (PARTITION BY policy_id ORDER BY entry_date, entry_type, entry_id)
    )::DECIMAL(18, 2) AS balance
FROM entries
WHERE entry_date <= DATE '2018-01-02'
