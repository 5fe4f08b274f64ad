-- The mart of the ready run days, each made from the drops through two days before.
-- uses: summaries_as_known
SELECT * EXCLUDE (through), through + 2 AS summary_date
FROM summaries_as_known
WHERE through + 2 BETWEEN DATE '2017-12-22' AND DATE '2018-01-02'
    AND through IN (SELECT extract_date FROM policies_raw)
