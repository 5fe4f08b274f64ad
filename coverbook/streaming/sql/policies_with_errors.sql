-- Every cleansed policy row with the rules it breaks, if any.
-- uses: judged_policies
SELECT * EXCLUDE (raw) FROM judged_policies
