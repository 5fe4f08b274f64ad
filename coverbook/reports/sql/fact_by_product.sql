-- The fact with each policy's product line.
-- uses: policy_fact, cleansed_coverages
SELECT policy_fact.*, product_line FROM policy_fact LEFT JOIN cleansed_coverages USING (coverage_id)
