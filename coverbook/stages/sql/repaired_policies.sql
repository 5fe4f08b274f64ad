-- The latest row of each policy among the valid rows and the quarantined ones that repairs release.
-- uses: valid_policies, quarantined_policies
WITH mended AS (
    SELECT * EXCLUDE (validation_errors) REPLACE (
        if(premium_amount < 0, -premium_amount, premium_amount) AS premium_amount,
        if(effective_date > end_date, end_date, effective_date) AS effective_date,
        if(effective_date > end_date, effective_date, end_date) AS end_date,
        coalesce(q.policy_status, (
            SELECT v.policy_status
            FROM valid_policies AS v
            WHERE v.policy_id = q.policy_id
                AND (v.update_timestamp IS NULL OR v.update_timestamp <= q.update_timestamp)
            ORDER BY
                v.update_timestamp DESC NULLS LAST, v.extract_date DESC,
                v.customer_id DESC NULLS LAST, v.coverage_id DESC NULLS LAST, v.policy_status DESC
            LIMIT 1
        )) AS policy_status
    )
    FROM quarantined_policies AS q
),
new_rows AS (
    SELECT * FROM mended WHERE policy_id IS NOT NULL AND policy_status IS NOT NULL
    EXCEPT
    SELECT * FROM valid_policies
)
SELECT *
FROM (SELECT *, false AS repaired FROM valid_policies UNION ALL SELECT *, true FROM new_rows)
QUALIFY row_number() OVER (
    PARTITION BY policy_id
    ORDER BY
        update_timestamp DESC NULLS LAST, extract_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, coverage_id DESC NULLS LAST,
        policy_status DESC NULLS LAST, coverage_details DESC NULLS LAST,
        effective_date DESC NULLS LAST, end_date DESC NULLS LAST,
        premium_amount DESC NULLS LAST
) = 1
