-- Each policy's changes of holder, status or premium as periods of validity.
-- uses: valid_policies
WITH versions AS (
    SELECT
        policy_id,
        customer_id,
        policy_status,
        TRY_CAST(premium_amount::VARCHAR AS DECIMAL(12, 2)) AS premium,
        CASE WHEN regexp_full_match(update_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND update_timestamp >= '0001' THEN try_strptime(update_timestamp, '%Y-%m-%d %H:%M:%S')
        END AS valid_from
    FROM valid_policies
    WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY policy_id, update_timestamp
        ORDER BY
            extract_date DESC NULLS LAST, customer_id DESC NULLS LAST,
            coverage_id DESC NULLS LAST, policy_status DESC NULLS LAST,
            coverage_details DESC NULLS LAST, effective_date DESC NULLS LAST,
            end_date DESC NULLS LAST, premium_amount DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *
    FROM versions
    WINDOW in_time AS (PARTITION BY policy_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1
        OR customer_id IS DISTINCT FROM lag(customer_id) OVER in_time
        OR policy_status IS DISTINCT FROM lag(policy_status) OVER in_time
        OR premium IS DISTINCT FROM lag(premium) OVER in_time
)
SELECT
    policy_id,
    (row_number() OVER in_order)::INT AS version_no,
    customer_id,
    policy_status,
    premium AS premium_amount,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY policy_id ORDER BY valid_from)
