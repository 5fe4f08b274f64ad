-- Unpaid premium by policy status and days overdue.
-- uses: settled_installments, policy_fact
SELECT
    policy_status,
    CASE
        WHEN days_late <= 30 THEN '0-30'
        WHEN days_late <= 60 THEN '31-60'
        WHEN days_late <= 90 THEN '61-90'
        ELSE '91+'
    END AS overdue_band,
    count(*) AS installments,
    count(DISTINCT policy_id) AS policies,
    sum(outstanding)::DECIMAL(18, 2) AS outstanding
FROM settled_installments
LEFT JOIN policy_fact USING (policy_id)
WHERE settled_installments.outstanding > 0
GROUP BY policy_status, overdue_band
