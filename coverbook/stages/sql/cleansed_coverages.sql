-- The coverage catalogue in standard form.
SELECT * REPLACE (
    CASE WHEN coverage_name NOT IN ('N/A', 'NULL', '') THEN coverage_name END AS coverage_name,
    trim(upper(product_line), ' ') AS product_line
)
FROM coverages_raw
