-- Active policies that end within 60 days of the report day and have no renewal.
-- uses: policy_fact, customer_dimension, renewal_links, settled_installments
SELECT
    policy_id,
    customer_id,
    full_name,
    email,
    end_date,
    (end_date - DATE '2018-01-02')::INT AS days_left,
    premium_amount,
    (
        SELECT coalesce(sum(outstanding), 0)
        FROM settled_installments AS i
        WHERE i.policy_id = f.policy_id
    )::DECIMAL(18, 2) AS outstanding
FROM policy_fact AS f
JOIN customer_dimension USING (customer_id)
WHERE policy_status = 'ACTIVE'
    AND days_left BETWEEN 0 AND 60
    AND policy_id NOT IN (SELECT prior_policy_id FROM renewal_links)
