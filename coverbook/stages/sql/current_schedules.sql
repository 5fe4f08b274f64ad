-- The latest valid row of each installment.
SELECT * EXCLUDE (update_timestamp, extract_date)
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(due_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND due_date >= '0001' THEN try_strptime(due_date, '%Y-%m-%d %H:%M:%S')
        END::DATE AS due_date,
        TRY_CAST(amount_due::VARCHAR AS DECIMAL(12, 2)) AS amount_due
    )
    FROM schedules_raw
)
WHERE schedule_id IS NOT NULL AND policy_id IS NOT NULL AND due_date IS NOT NULL AND amount_due >= 0
QUALIFY row_number() OVER (
    PARTITION BY schedule_id
    ORDER BY
        update_timestamp DESC NULLS LAST, extract_date DESC NULLS LAST,
        policy_id DESC NULLS LAST, installment_no DESC NULLS LAST, due_date DESC NULLS LAST,
        amount_due DESC NULLS LAST
) = 1
