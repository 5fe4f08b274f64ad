-- The cleansed policy rows that break no rule.
-- uses: judged_policies
SELECT * EXCLUDE (raw, validation_errors) FROM judged_policies WHERE len(validation_errors) = 0
