-- Policies with quarantined rows newer than their kept row, or with no kept row.
-- uses: quarantined_policies, current_policies
SELECT
    q.policy_id,
    CASE WHEN kept.policy_id IS NULL THEN 'MISSING' ELSE 'STALE' END AS problem,
    kept.update_timestamp AS kept_timestamp,
    max(q.update_timestamp) AS rejected_timestamp,
    count(*) AS blocking_rows
FROM quarantined_policies AS q
LEFT JOIN current_policies AS kept ON q.policy_id = kept.policy_id
WHERE q.policy_id IS NOT NULL AND (
    kept.policy_id IS NULL
    OR q.update_timestamp > kept.update_timestamp
    OR (q.update_timestamp IS NOT NULL AND kept.update_timestamp IS NULL)
)
GROUP BY q.policy_id, kept.policy_id, kept.update_timestamp
