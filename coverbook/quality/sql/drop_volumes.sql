-- Each day's drop after the initial load, judged against the median of the 28 days before.
-- uses: arrivals
WITH days AS (
    SELECT
        table_name,
        unnest(generate_series(min(extract_date) + 1, max(extract_date), INTERVAL 1 DAY))::DATE
            AS extract_date
    FROM arrivals
    GROUP BY table_name
),
sizes AS (
    SELECT
        table_name,
        extract_date,
        count(arrivals.table_name) AS row_count,
        median(count(arrivals.table_name)) OVER (
            PARTITION BY table_name ORDER BY extract_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM days
    LEFT JOIN arrivals USING (table_name, extract_date)
    GROUP BY table_name, extract_date
)
SELECT
    *,
    CASE
        WHEN row_count = 0 THEN 'MISSING'
        WHEN row_count > 2 * baseline THEN 'HIGH'
        WHEN row_count < baseline / 2 THEN 'LOW'
        ELSE 'OK'
    END AS verdict
FROM sizes
