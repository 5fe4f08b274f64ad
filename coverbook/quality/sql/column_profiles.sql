-- Nulls, distinct values, missing-value tokens and greatest length of every raw column.
WITH layouts AS (
    SELECT 'policies_raw' AS table_name, * FROM (DESCRIBE policies_raw)
    UNION ALL
    SELECT 'customers_raw', * FROM (DESCRIBE customers_raw)
    UNION ALL
    SELECT 'coverages_raw', * FROM (DESCRIBE coverages_raw)
    UNION ALL
    SELECT 'schedules_raw', * FROM (DESCRIBE schedules_raw)
    UNION ALL
    SELECT 'payments_raw', * FROM (DESCRIBE payments_raw)
    UNION ALL
    SELECT 'endorsements_raw', * FROM (DESCRIBE endorsements_raw)
),
cells AS (
    SELECT 'policies_raw' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM policies_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'coverages_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM coverages_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'schedules_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM schedules_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'endorsements_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM endorsements_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS null_count,
    count(DISTINCT CASE WHEN column_type = 'DOUBLE' AND cell = '-0.0' THEN '0.0' ELSE cell END)
        AS distinct_count,
    CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (cell IN ('N/A', 'NULL', ''))
    END AS token_count,
    CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM layouts
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
