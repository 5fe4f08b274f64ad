-- The raw policy rows that break a standard rule or one of the two strict ones.
-- uses: judged_policies
SELECT unnest(raw), errors AS validation_errors
FROM (
    SELECT
        raw,
        validation_errors
        || CASE
            WHEN raw.premium_amount IS NULL OR isnan(raw.premium_amount) THEN ['MissingPremium']
            ELSE []
        END
        || CASE
            WHEN raw.effective_date IS NOT NULL AND effective_date IS NULL THEN ['UnparseableDate']
            WHEN raw.end_date IS NOT NULL AND end_date IS NULL THEN ['UnparseableDate']
            ELSE []
        END AS errors
    FROM judged_policies
)
WHERE len(errors) > 0
