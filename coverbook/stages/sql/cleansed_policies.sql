-- Every raw policy row in standard form.
-- uses: policies_before_and_after
SELECT * EXCLUDE (raw) FROM policies_before_and_after
