-- The endorsements by which one policy continues another.
-- uses: current_endorsements
SELECT endorsement_id, policy_id, prior_policy_id
FROM current_endorsements
WHERE endorsement_type = 'RENEWAL' AND prior_policy_id <> policy_id
