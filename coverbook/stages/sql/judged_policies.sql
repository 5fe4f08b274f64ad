-- Every policy row, cleansed and raw, with the list of the rules it breaks.
-- uses: policies_before_and_after
SELECT
    *,
    list_filter(
        [
            CASE WHEN premium_amount < 0 THEN 'NegativePremium' END,
            CASE WHEN effective_date > end_date THEN 'InvalidDateSequence' END,
            CASE WHEN policy_status IS NULL THEN 'NullPolicyStatus' END,
            CASE WHEN policy_id IS NULL THEN 'NullPolicyId' END
        ],
        lambda label: label IS NOT NULL
    ) AS validation_errors
FROM policies_before_and_after
