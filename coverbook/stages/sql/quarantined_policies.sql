-- The cleansed policy rows that break a rule.
-- uses: judged_policies
SELECT * EXCLUDE (raw) FROM judged_policies WHERE len(validation_errors) > 0
