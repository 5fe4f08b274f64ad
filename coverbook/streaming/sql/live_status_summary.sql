-- The status summary without its date.
-- uses: status_summary
SELECT * EXCLUDE (summary_date) FROM status_summary
