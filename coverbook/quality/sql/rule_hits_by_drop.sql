-- Valid and invalid policy rows, and the hits of each rule, per drop.
-- uses: judged_policies
SELECT
    extract_date,
    count(*) AS total_rows,
    count(*) FILTER (len(validation_errors) = 0) AS valid_rows,
    count(*) FILTER (len(validation_errors) > 0) AS invalid_rows,
    count(*) FILTER ('NegativePremium' IN validation_errors) AS negative_premium,
    count(*) FILTER ('InvalidDateSequence' IN validation_errors) AS invalid_date_sequence,
    count(*) FILTER ('NullPolicyStatus' IN validation_errors) AS null_policy_status,
    count(*) FILTER ('NullPolicyId' IN validation_errors) AS null_policy_id
FROM judged_policies
GROUP BY extract_date
