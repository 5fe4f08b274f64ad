-- The fact and mart partitions of the three most recent run days, with their row counts.
-- uses: summaries_as_known
WITH days AS (
    SELECT through + 2 AS run_day, sum(total_policies)::BIGINT AS fact_rows, count(*) AS mart_rows
    FROM summaries_as_known
    WHERE through + 2 BETWEEN DATE '2017-12-31' AND DATE '2018-01-02'
    GROUP BY through
)
SELECT
    'fact_policy_transactions' AS table_name,
    'processing_date=' || run_day AS partition_name,
    fact_rows AS row_count
FROM days
UNION ALL
SELECT 'agg_daily_policy_summary', 'summary_date=' || run_day, mart_rows FROM days
