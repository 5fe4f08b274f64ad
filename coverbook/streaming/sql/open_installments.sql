-- The billed installments that aren't paid up.
-- uses: settled_installments
SELECT * EXCLUDE (settled_date, days_late) FROM settled_installments WHERE outstanding > 0
