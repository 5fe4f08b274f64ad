from pyspark.sql.functions import lit

from coverbook.operators.intervals import forward_fill, merge_day_ranges, split_by_month
from tests.support.compare import values
from tests.support.rows import day


def make_intervals_df(spark, *rows):
    parsed_rows = [(key, day(start), day(end)) for key, start, end in rows]
    return spark.createDataFrame(parsed_rows, "key int, first date, last date")


def test_merges_nested_overlapping_and_adjacent_ranges(spark):
    intervals_df = make_intervals_df(
        spark,
        (1, "2017-01-01", "2017-01-31"),
        (1, "2017-01-05", "2017-01-06"),
        (1, "2017-01-20", "2017-02-10"),
        (1, "2017-02-11", "2017-02-11"),
        (1, "2017-02-13", "9999-12-31"),
        (1, "2017-02-13", "2017-03-01"),
        (2, "2017-02-12", "2017-02-12"),
    )
    assert values(merge_day_ranges(intervals_df, "key", "first", "last")) == [
        (1, day("2017-01-01"), day("2017-02-11"), 4, None),
        (1, day("2017-02-13"), day("9999-12-31"), 2, 1),
        (2, day("2017-02-12"), day("2017-02-12"), 1, None),
    ]


def test_split_by_month_returns_only_requested_months(spark):
    intervals_df = make_intervals_df(
        spark,
        (1, "2015-06-01", "2016-02-10"),
        (2, "2016-02-29", "9999-12-31"),
        (3, "2016-04-01", "2016-04-02"),
    )
    monthly_df = split_by_month(
        intervals_df, "first", "last", day("2016-01-15"), day("2016-03-01")
    )
    assert values(monthly_df, "key", "month_start", "days_in_month") == [
        (1, day("2016-01-01"), 31),
        (1, day("2016-02-01"), 10),
        (2, day("2016-02-01"), 1),
        (2, day("2016-03-01"), 31),
    ]


def test_forward_fill_repeats_value_until_next_observation(spark):
    rows = [("a", 1, 10), ("a", 3, 30), ("b", 4, 5)]
    sparse_df = spark.createDataFrame(rows, "key string, step int, level int")
    filled_df = forward_fill(sparse_df, ["key"], "step", "each_step", last=lit(4))
    assert values(filled_df, "key", "each_step", "level") == [
        ("a", 1, 10),
        ("a", 2, 10),
        ("a", 3, 30),
        ("a", 4, 30),
        ("b", 4, 5),
    ]
