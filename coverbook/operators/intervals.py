"""Operators for date ranges and dense series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    sequence,
    when,
)

from coverbook.functions.times import months_since
from coverbook.periods import month_start


def merge_day_ranges(
    ranges: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent inclusive date ranges (gaps and islands).

    Returns ``spell_start``, ``spell_end``, the number of ``ranges`` merged, and ``gap_days`` since
    the key's previous spell. Ranges with the same start date are aggregated first, so each
    window partition has at most one row per calendar day.
    """
    ranges_by_start = ranges.groupBy(key, col(start_col).alias("start")).agg(
        F.max(end_col).alias("end"), count("*").alias("ranges")
    )
    window = Window.partitionBy(key).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap = col("gap_days")
    spell_no = count_if(gap > 0).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranges_by_start.withColumn("gap_days", datediff("start", prev_max_end) - 1)
        .withColumn("spell_no", spell_no)
        .groupBy(key, "spell_no")
        .agg(
            F.min("start").alias("spell_start"),
            F.max("end").alias("spell_end"),
            F.sum("ranges").alias("ranges"),
            F.max(when(gap > 0, gap)).alias("gap_days"),
        )
        .drop("spell_no")
    )


def split_by_month(
    ranges: DataFrame, start_col: str, end_col: str, first_month: date, last_month: date
) -> DataFrame:
    """Explode each inclusive date range into one row per month, limited to the given months.

    Adds ``month_start`` and ``days_in_month``, the number of days the range covers in that month.
    """
    base_month = month_start(first_month)
    start = greatest(start_col, lit(base_month))
    end = least(end_col, last_day(lit(last_month)))
    offsets = sequence(months_since(start, base_month), months_since(end, base_month))
    days = (
        datediff(least(end, last_day("month_start")), greatest(start, "month_start"))
        + 1
    )
    return (
        ranges.where(start <= end)
        .withColumn("month_start", explode(offsets))
        .withColumn("month_start", add_months(lit(base_month), "month_start"))
        .withColumn("days_in_month", days)
    )


def forward_fill(
    series: DataFrame, keys: Sequence[str], step_col: str, output_col: str, last: Column
) -> DataFrame:
    """Forward-fill an aggregated series by repeating each row until its key's next row.

    ``step_col`` is a date or integer column, and ``output_col`` names its new, dense counterpart.
    Each key's final row is repeated through ``last``.
    """
    fill_end = lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col)) - 1
    with_fill_end = series.withColumn(output_col, coalesce(fill_end, last))
    return with_fill_end.withColumn(output_col, explode(sequence(step_col, output_col)))
