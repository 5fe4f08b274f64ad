-- Settled payments by day and method.
-- uses: current_payments
SELECT
    paid_at::DATE AS paid_date,
    payment_method,
    count(*) AS payments,
    sum(amount)::DECIMAL(18, 2) AS collected
FROM current_payments
WHERE payment_status = 'SETTLED'
GROUP BY paid_date, payment_method
