-- Customers and their active policies by region, gender and age band.
-- uses: customer_dimension, policy_fact
SELECT
    country,
    state_province,
    gender,
    CASE WHEN date_of_birth <= DATE '2018-01-02'
        THEN (year(age(DATE '2018-01-02', date_of_birth)) // 10 * 10)::INT
    END AS age_band,
    count(DISTINCT c.customer_id) AS customers,
    count(DISTINCT f.customer_id) AS active_customers,
    count(policy_id) AS active_policies,
    coalesce(sum(premium_amount), 0)::DECIMAL(18, 2) AS active_premium
FROM customer_dimension AS c
LEFT JOIN policy_fact AS f ON c.customer_id = f.customer_id AND policy_status = 'ACTIVE'
GROUP BY country, state_province, gender, age_band
