-- The latest valid row of each endorsement.
SELECT * EXCLUDE (update_timestamp, extract_date)
FROM (
    SELECT * REPLACE (
        trim(upper(endorsement_type), ' ') AS endorsement_type,
        CASE WHEN regexp_full_match(effective_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND effective_date >= '0001' THEN try_strptime(effective_date, '%Y-%m-%d %H:%M:%S')
        END::DATE AS effective_date,
        CASE
            WHEN premium_change IS NULL OR isnan(premium_change) THEN 0
            ELSE TRY_CAST(premium_change::VARCHAR AS DECIMAL(12, 2))
        END AS premium_change,
        CASE WHEN notes NOT IN ('N/A', 'NULL', '') THEN notes END AS notes
    )
    FROM endorsements_raw
)
WHERE endorsement_id IS NOT NULL AND policy_id IS NOT NULL AND effective_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY endorsement_id
    ORDER BY
        update_timestamp DESC NULLS LAST, extract_date DESC NULLS LAST,
        policy_id DESC NULLS LAST, endorsement_type DESC NULLS LAST,
        effective_date DESC NULLS LAST, premium_change DESC NULLS LAST,
        prior_policy_id DESC NULLS LAST, notes DESC NULLS LAST
) = 1
