-- Each customer's changes of email or address as periods of validity.
-- uses: cleansed_customers
WITH versions AS (
    SELECT
        *,
        [email, street_address, city, state_province, postal_code, country] AS details,
        CASE WHEN regexp_full_match(update_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND update_timestamp >= '0001' THEN try_strptime(update_timestamp, '%Y-%m-%d %H:%M:%S')
        END AS valid_from
    FROM cleansed_customers
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, update_timestamp
        ORDER BY
            extract_date DESC NULLS LAST, full_name DESC NULLS LAST, gender DESC NULLS LAST,
            email DESC NULLS LAST, street_address DESC NULLS LAST, city DESC NULLS LAST,
            state_province DESC NULLS LAST, postal_code DESC NULLS LAST,
            country DESC NULLS LAST, date_of_birth DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *
    FROM versions
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    customer_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    email,
    street_address,
    city,
    state_province,
    postal_code,
    country
FROM changes
