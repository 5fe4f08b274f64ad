-- What entered, left or changed in the active book, by month and kind of movement.
-- uses: policy_periods
WITH states AS (
    SELECT
        *,
        (policy_status = 'ACTIVE')::INT AS active,
        coalesce(premium_amount, 0) * active AS premium
    FROM policy_periods
),
steps AS (
    SELECT
        valid_from,
        policy_status,
        lag(policy_status) OVER in_order AS status_before,
        active - lag(active, 1, 0) OVER in_order AS policies,
        premium - lag(premium, 1, 0) OVER in_order AS change
    FROM states
    WINDOW in_order AS (PARTITION BY policy_id ORDER BY version_no)
)
SELECT
    date_trunc('month', valid_from)::DATE AS month_start,
    CASE
        WHEN steps.policies = 0 THEN 'PREMIUM_CHANGE'
        WHEN steps.policies = 1 AND status_before = 'LAPSED' THEN 'REINSTATEMENT'
        WHEN steps.policies = 1 THEN 'ACTIVATION'
        WHEN policy_status = 'LAPSED' THEN 'LAPSE'
        WHEN policy_status = 'CANCELLED' THEN 'CANCELLATION'
        WHEN policy_status = 'EXPIRED' THEN 'EXPIRY'
        ELSE 'OTHER_EXIT'
    END AS movement,
    count(*) AS events,
    sum(policies)::BIGINT AS policies,
    sum(change)::DECIMAL(18, 2) AS premium
FROM steps
WHERE policies <> 0 OR change <> 0
GROUP BY month_start, movement
