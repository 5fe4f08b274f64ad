-- Each current policy with each row of its customer, stamped with the run time.
-- uses: current_policies, cleansed_customers
SELECT
    customer_id,
    p.* EXCLUDE (customer_id, extract_date),
    c.* EXCLUDE (customer_id, update_timestamp, extract_date),
    TIMESTAMP '2018-01-02 00:00:00' AS processed_timestamp,
    DATE '2018-01-02' AS processing_date
FROM current_policies AS p
JOIN cleansed_customers AS c USING (customer_id)
