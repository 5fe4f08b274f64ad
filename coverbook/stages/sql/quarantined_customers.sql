-- The cleansed customer rows that break a rule.
-- uses: cleansed_customers
SELECT
    *,
    list_filter(
        [
            CASE WHEN customer_id IS NULL THEN 'NullCustomerId' END,
            CASE WHEN coalesce(full_name, '') = '' THEN 'MissingName' END,
            CASE
                WHEN len(string_split(email, '@')) <> 2 OR email LIKE '@%' OR email LIKE '%@'
                    THEN 'InvalidEmail'
            END,
            CASE WHEN date_of_birth > extract_date THEN 'FutureBirthDate' END
        ],
        lambda label: label IS NOT NULL
    ) AS validation_errors
FROM cleansed_customers
WHERE len(validation_errors) > 0
