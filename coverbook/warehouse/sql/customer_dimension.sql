-- The latest cleansed row of each customer.
-- uses: cleansed_customers
SELECT * EXCLUDE (update_timestamp, extract_date)
FROM cleansed_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY
        update_timestamp DESC NULLS LAST, extract_date DESC NULLS LAST,
        full_name DESC NULLS LAST, gender DESC NULLS LAST, email DESC NULLS LAST,
        street_address DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST,
        postal_code DESC NULLS LAST, country DESC NULLS LAST, date_of_birth DESC NULLS LAST
) = 1
