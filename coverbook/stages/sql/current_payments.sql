-- The latest valid row of each payment.
SELECT * EXCLUDE (update_timestamp, extract_date)
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(paid_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND paid_at >= '0001' THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S')
        END AS paid_at,
        TRY_CAST(amount::VARCHAR AS DECIMAL(12, 2)) AS amount,
        trim(upper(payment_method), ' ') AS payment_method,
        trim(upper(payment_status), ' ') AS payment_status
    )
    FROM payments_raw
)
WHERE payment_id IS NOT NULL AND policy_id IS NOT NULL AND paid_at IS NOT NULL AND amount >= 0
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY
        update_timestamp DESC NULLS LAST, extract_date DESC NULLS LAST,
        policy_id DESC NULLS LAST, schedule_id DESC NULLS LAST, paid_at DESC NULLS LAST,
        amount DESC NULLS LAST, payment_method DESC NULLS LAST, payment_status DESC NULLS LAST
) = 1
