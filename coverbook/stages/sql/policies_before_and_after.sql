-- Every raw policy row, cleansed, with its original values in the struct raw.
SELECT
    policy_id,
    customer_id,
    coverage_id,
    trim(upper(policy_status), ' ') AS policy_status,
    CASE WHEN coverage_details NOT IN ('N/A', 'NULL', '') THEN coverage_details
    END AS coverage_details,
    CASE WHEN regexp_full_match(effective_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND effective_date >= '0001' THEN try_strptime(effective_date, '%Y-%m-%d %H:%M:%S')
    END::DATE AS effective_date,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND end_date >= '0001' THEN try_strptime(end_date, '%Y-%m-%d %H:%M:%S')
    END::DATE AS end_date,
    CASE WHEN NOT isnan(premium_amount) THEN premium_amount ELSE 0 END AS premium_amount,
    update_timestamp,
    extract_date,
    original AS raw
FROM policies_raw AS original
