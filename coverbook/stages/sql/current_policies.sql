-- The latest valid row of each policy.
-- uses: valid_policies
SELECT *
FROM valid_policies
QUALIFY row_number() OVER (
    PARTITION BY policy_id
    ORDER BY
        update_timestamp DESC NULLS LAST, extract_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, coverage_id DESC NULLS LAST,
        policy_status DESC NULLS LAST, coverage_details DESC NULLS LAST,
        effective_date DESC NULLS LAST, end_date DESC NULLS LAST,
        premium_amount DESC NULLS LAST
) = 1
