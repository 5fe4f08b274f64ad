-- Changes of status by month, with the mean time since the change before.
-- uses: policy_periods
WITH moves AS (
    SELECT
        *,
        lag(policy_status) OVER (PARTITION BY policy_id ORDER BY version_no) AS from_status
    FROM policy_periods
    QUALIFY from_status IS DISTINCT FROM policy_status
)
SELECT
    date_trunc('month', valid_from)::DATE AS month_start,
    from_status,
    policy_status AS to_status,
    count(*) AS moves,
    avg(epoch(valid_from) - epoch(moved_before)) / 86400 AS mean_days
FROM (
    SELECT *, lag(valid_from) OVER (PARTITION BY policy_id ORDER BY version_no) AS moved_before
    FROM moves
)
GROUP BY ALL
