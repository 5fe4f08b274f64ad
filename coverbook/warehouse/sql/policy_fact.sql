-- The current policies of known customers, in the warehouse's types.
-- uses: current_policies
SELECT
    policy_id,
    customer_id,
    coverage_id,
    policy_status,
    TRY_CAST(premium_amount::VARCHAR AS DECIMAL(12, 2)) AS premium_amount,
    effective_date,
    end_date,
    CASE WHEN regexp_full_match(update_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND update_timestamp >= '0001' THEN try_strptime(update_timestamp, '%Y-%m-%d %H:%M:%S')
    END AS last_update_timestamp,
    DATE '2018-01-02' AS processing_date
FROM current_policies
WHERE customer_id IN (SELECT customer_id FROM customers_raw)
