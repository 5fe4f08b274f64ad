-- Every raw customer row in standard form.
-- uses: customers_before_and_after
SELECT * EXCLUDE (raw) FROM customers_before_and_after
