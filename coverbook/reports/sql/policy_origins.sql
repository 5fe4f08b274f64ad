-- Each policy's original, found one predecessor at a time.
-- uses: current_policies, renewal_links
WITH RECURSIVE predecessors AS (
    SELECT policy_id AS child, arg_min(prior_policy_id, endorsement_id) AS parent
    FROM renewal_links
    GROUP BY policy_id
),
walks (policy_id, reached, path) AS (
    SELECT policy_id, policy_id, [policy_id] FROM current_policies
    UNION ALL
    SELECT policy_id, parent, list_append(path, parent)
    FROM walks
    JOIN predecessors ON reached = child
    WHERE NOT list_contains(path, parent)
)
SELECT
    policy_id,
    reached AS original_policy_id,
    (len(path) - 1)::INT AS renewals,
    reached IS NULL AS in_loop
FROM current_policies
LEFT JOIN (SELECT * FROM walks ANTI JOIN predecessors ON reached = child) USING (policy_id)
