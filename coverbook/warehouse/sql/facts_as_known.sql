-- The fact as it follows from the drops through some early days and each recent one.
-- uses: valid_policies
WITH days AS (
    SELECT unnest(['2016-12-31', '2017-01-01', '2017-01-03', '2017-09-30']::DATE[]) AS through
    UNION ALL
    SELECT DATE '2017-12-20' + later::INT FROM range(13) AS t (later)
),
latest AS (
    SELECT *
    FROM valid_policies
    JOIN days ON extract_date <= through
    QUALIFY row_number() OVER (
        PARTITION BY through, policy_id
        ORDER BY
            update_timestamp DESC NULLS LAST, extract_date DESC NULLS LAST,
            customer_id DESC NULLS LAST, coverage_id DESC NULLS LAST,
            policy_status DESC NULLS LAST, coverage_details DESC NULLS LAST,
            effective_date DESC NULLS LAST, end_date DESC NULLS LAST,
            premium_amount DESC NULLS LAST
    ) = 1
)
SELECT * REPLACE (TRY_CAST(premium_amount::VARCHAR AS DECIMAL(12, 2)) AS premium_amount)
FROM latest
WHERE EXISTS (
    SELECT 1 FROM customers_raw AS c
    WHERE c.customer_id = latest.customer_id AND c.extract_date <= latest.through
)
