-- Each policy's runs of unchanged fact rows over the caught-up days, but for the newest three.
-- uses: facts_as_known, caught_up_mart
WITH old_days AS (
    SELECT summary_date AS day, row_number() OVER (ORDER BY summary_date) AS number
    FROM (SELECT DISTINCT summary_date FROM caught_up_mart)
    QUALIFY number <= count(*) OVER () - 3
),
states AS (
    SELECT
        policy_id, customer_id, coverage_id, policy_status, premium_amount,
        effective_date, end_date,
        CASE WHEN regexp_full_match(update_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND update_timestamp >= '0001' THEN try_strptime(update_timestamp, '%Y-%m-%d %H:%M:%S')
        END AS last_update_timestamp,
        day,
        number - row_number() OVER (
            PARTITION BY
                policy_id, customer_id, coverage_id, policy_status, premium_amount,
                effective_date, end_date, last_update_timestamp
            ORDER BY day
        ) AS island
    FROM facts_as_known
    JOIN old_days ON through + 2 = day
)
SELECT * EXCLUDE (island)
FROM (
    SELECT * EXCLUDE (day), min(day) AS first_date, max(day) AS last_date FROM states GROUP BY ALL
)
