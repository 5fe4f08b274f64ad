-- For each rule, how long its rejected rows waited for a valid row of their policy.
-- uses: quarantined_policies, valid_policies
WITH waits AS (
    SELECT
        unnest(validation_errors) AS rule,
        (
            SELECT min(v.extract_date) FROM valid_policies AS v
            WHERE v.policy_id = q.policy_id AND v.extract_date > q.extract_date
        ) - extract_date AS days
    FROM quarantined_policies AS q
)
SELECT
    rule,
    count(*) AS rejected_rows,
    count(days) AS repaired_rows,
    avg(days) AS mean_days,
    max(days)::INT AS max_days
FROM waits
GROUP BY rule
