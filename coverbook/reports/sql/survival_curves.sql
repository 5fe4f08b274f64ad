-- The share of each entry year's policies that haven't lapsed, by periods of 30 days.
-- uses: policy_periods
WITH versions AS (
    SELECT * FROM policy_periods WHERE valid_from < TIMESTAMP '2018-01-02'
),
lives AS (
    SELECT
        entered,
        coalesce(min(valid_from), TIMESTAMP '2018-01-02') AS ended,
        coalesce(arg_min(policy_status, valid_from) = 'LAPSED', FALSE) AS is_lapse
    FROM (
        SELECT policy_id, min(valid_from) AS entered
        FROM versions
        WHERE policy_status = 'ACTIVE'
        GROUP BY policy_id
    ) AS entries
    LEFT JOIN versions
        ON entries.policy_id = versions.policy_id
        AND valid_from > entered
        AND policy_status IN ('LAPSED', 'EXPIRED', 'CANCELLED')
    GROUP BY entries.policy_id, entered
),
periods AS (
    SELECT
        entry_year,
        period_no,
        (sum(count(*)) OVER (PARTITION BY entry_year ORDER BY period_no DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_lapse) AS lapsed,
        count(*) FILTER (NOT is_lapse) AS censored
    FROM (
        SELECT
            year(entered)::INT AS entry_year,
            floor((epoch(ended) - epoch(entered)) / (30 * 86400))::INT AS period_no,
            is_lapse
        FROM lives
    )
    GROUP BY entry_year, period_no
)
SELECT
    *,
    product(1 - lapsed / at_risk) OVER (PARTITION BY entry_year ORDER BY period_no) AS survival
FROM periods
