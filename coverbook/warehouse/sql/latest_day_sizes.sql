-- The fact's row count on each of the ten latest days after catching up.
-- uses: caught_up_mart
SELECT summary_date AS processing_date, sum(total_policies)::BIGINT AS row_count
FROM caught_up_mart
GROUP BY summary_date
ORDER BY summary_date DESC
LIMIT 10
