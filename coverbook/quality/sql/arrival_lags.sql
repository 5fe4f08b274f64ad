-- How long changes took to arrive, by table and month.
-- uses: arrivals
SELECT
    table_name,
    date_trunc('month', extract_date)::DATE AS extract_month,
    count(*) AS row_count,
    count(*) - count(lag_days) AS unknown_rows,
    count(*) FILTER (lag_days > 2) AS late_rows,
    max(lag_days)::INT AS max_lag_days,
    avg(lag_days) AS mean_lag_days
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(update_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND update_timestamp >= '0001' THEN try_strptime(update_timestamp, '%Y-%m-%d %H:%M:%S')
        END::DATE AS written_on,
        extract_date - written_on AS lag_days
    FROM arrivals
)
GROUP BY ALL
