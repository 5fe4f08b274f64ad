-- Payment attempts and money collected by month and method.
-- uses: current_payments
SELECT
    *,
    (
        sum(collected) OVER (PARTITION BY payment_method, year(month_start) ORDER BY month_start)
    )::DECIMAL(18, 2) AS collected_ytd
FROM (
    SELECT
        date_trunc('month', paid_at)::DATE AS month_start,
        payment_method,
        count(*) AS attempts,
        count(*) FILTER (payment_status = 'SETTLED') AS settled,
        count(*) FILTER (payment_status = 'FAILED') AS failed,
        count(*) FILTER (payment_status = 'REVERSED') AS reversed,
        coalesce(sum(amount) FILTER (payment_status = 'SETTLED'), 0)::DECIMAL(18, 2) AS collected
    FROM current_payments
    GROUP BY month_start, payment_method
)
