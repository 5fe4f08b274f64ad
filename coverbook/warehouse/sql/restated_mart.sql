-- Three days of the mart, the middle one restated with the drops through that day itself.
-- uses: summaries_as_known
SELECT * EXCLUDE (through)
FROM summaries_as_known
JOIN (
    VALUES
    (DATE '2017-12-29', DATE '2017-12-31'),
    (DATE '2018-01-01', DATE '2018-01-01'),
    (DATE '2017-12-31', DATE '2018-01-02')
) AS days (through, summary_date) USING (through)
