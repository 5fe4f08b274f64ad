-- When each raw row was written and when it came.
SELECT 'policies_raw' AS table_name, update_timestamp, extract_date FROM policies_raw
UNION ALL
SELECT 'customers_raw', update_timestamp, extract_date FROM customers_raw
UNION ALL
SELECT 'schedules_raw', update_timestamp, extract_date FROM schedules_raw
UNION ALL
SELECT 'payments_raw', update_timestamp, extract_date FROM payments_raw
UNION ALL
SELECT 'endorsements_raw', update_timestamp, extract_date FROM endorsements_raw
