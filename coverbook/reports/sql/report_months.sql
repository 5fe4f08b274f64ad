-- The months reported on by default.
SELECT first_day::DATE AS month_start, last_day(first_day) AS month_end
FROM generate_series(DATE '2014-01-01', DATE '2017-12-01', INTERVAL 1 MONTH) AS months (first_day)
