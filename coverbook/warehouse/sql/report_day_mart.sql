-- The mart rows that the report day's run adds.
-- uses: caught_up_mart
SELECT * FROM caught_up_mart WHERE summary_date = DATE '2018-01-02'
