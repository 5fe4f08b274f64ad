-- Each billed installment with what had been paid for it by the report day.
-- uses: current_schedules, current_payments
WITH receipts AS (
    SELECT
        schedule_id,
        amount,
        paid_at::DATE AS paid_on,
        sum(amount) OVER (PARTITION BY schedule_id ORDER BY paid_at) AS paid_so_far
    FROM current_payments
    WHERE payment_status = 'SETTLED' AND paid_at::DATE <= DATE '2018-01-02'
)
SELECT
    schedule_id,
    policy_id,
    due_date,
    amount_due,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_paid,
    greatest(amount_due - amount_paid, 0)::DECIMAL(12, 2) AS outstanding,
    min(paid_on) FILTER (paid_so_far >= amount_due) AS settled_date,
    greatest(coalesce(settled_date, DATE '2018-01-02') - due_date, 0)::INT AS days_late
FROM current_schedules
LEFT JOIN receipts USING (schedule_id)
WHERE amount_due > 0 AND due_date <= DATE '2018-01-02'
GROUP BY schedule_id, policy_id, due_date, amount_due
