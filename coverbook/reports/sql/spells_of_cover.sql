-- Each customer's unbroken spells of cover, found by counting the policies in force day by day.
-- uses: policy_fact
WITH terms AS (
    SELECT *
    FROM policy_fact
    WHERE policy_status IN ('ACTIVE', 'EXPIRED') AND effective_date <= end_date
),
turns AS (
    SELECT
        customer_id,
        turn_day,
        count(*) FILTER (step = 1) AS started,
        sum(sum(step)) OVER (PARTITION BY customer_id ORDER BY turn_day) AS in_force
    FROM (
        SELECT customer_id, effective_date AS turn_day, 1 AS step FROM terms
        UNION ALL
        SELECT customer_id, end_date + 1, -1 FROM terms
    )
    GROUP BY customer_id, turn_day
),
spells AS (
    SELECT
        customer_id,
        min(turn_day) AS spell_start,
        max(turn_day) - 1 AS spell_end,
        sum(started)::BIGINT AS policies
    FROM (
        SELECT
            *,
            count(*) FILTER (in_force = 0) OVER (PARTITION BY customer_id ORDER BY turn_day DESC)
                AS spell
        FROM turns
    )
    GROUP BY customer_id, spell
)
SELECT
    *,
    (spell_start - lag(spell_end) OVER (PARTITION BY customer_id ORDER BY spell_start) - 1)::INT
        AS gap_days
FROM spells
