-- The premium of each active or expired policy, less its installments and endorsements.
-- uses: policy_fact, current_schedules, current_endorsements
WITH billed AS (SELECT policy_id, sum(amount_due) AS due FROM current_schedules GROUP BY ALL),
changed AS (
    SELECT policy_id, sum(premium_change) AS change
    FROM current_endorsements
    WHERE endorsement_type IS DISTINCT FROM 'RENEWAL'
    GROUP BY ALL
)
SELECT
    policy_id,
    premium_amount,
    coalesce(due, 0)::DECIMAL(18, 2) AS scheduled,
    coalesce(change, 0)::DECIMAL(18, 2) AS endorsed,
    (premium_amount - scheduled - endorsed)::DECIMAL(18, 2) AS unexplained,
    CASE
        WHEN premium_amount IS NULL THEN 'NO_PREMIUM'
        WHEN due IS NULL THEN 'NO_SCHEDULE'
        WHEN unexplained = 0 THEN 'MATCHED'
        ELSE 'MISMATCH'
    END AS verdict
FROM policy_fact
LEFT JOIN billed USING (policy_id)
LEFT JOIN changed USING (policy_id)
WHERE policy_status IN ('ACTIVE', 'EXPIRED')
