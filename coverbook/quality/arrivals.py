"""Timeliness and volume checks for the daily extracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    percentile,
    trunc,
    when,
)

from coverbook.frames import union_all
from coverbook.functions.times import parse_day
from coverbook.operators.intervals import forward_fill
from coverbook.periods import LAG_DAYS
from coverbook.plans.book import Source, open_book
from coverbook.schemas import INCREMENTAL_TABLES

# Flag an extract whose row count is above or below the baseline by more than this factor.
VOLUME_TOLERANCE = 2


def late_arrivals(
    spark: SparkSession, source: Source, lag_days: int = LAG_DAYS
) -> DataFrame:
    """Report update-to-extract lag and the number of rows over ``lag_days``, by table and month."""
    lag = datediff("extract_date", parse_day(col("update_timestamp")))
    lags = _read_arrivals(spark, source).select(
        "table_name",
        trunc("extract_date", "month").alias("extract_month"),
        lag.alias("lag"),
    )
    return lags.groupBy("table_name", "extract_month").agg(
        count("*").alias("row_count"),
        count_if(col("lag").isNull()).alias("unknown_rows"),
        count_if(col("lag") > lag_days).alias("late_rows"),
        F.max("lag").alias("max_lag_days"),
        avg("lag").alias("mean_lag_days"),
    )


def drop_volume_check(
    spark: SparkSession, source: Source, baseline_days: int = 28
) -> DataFrame:
    """Compare each table's daily row counts after the initial load with their trailing median."""
    extracts = _read_arrivals(spark, source).groupBy(
        "table_name", col("extract_date").alias("drop")
    )
    initial_load_date = F.min("drop").over(Window.partitionBy("table_name"))
    extract_counts = extracts.count().withColumn("initial", initial_load_date)
    daily_df = forward_fill(
        extract_counts, ["table_name"], "drop", "extract_date", last=col("drop")
    )

    day = col("extract_date")
    row_count = col("row_count")
    baseline = col("baseline")
    baseline_window = (
        Window.partitionBy("table_name").orderBy(day).rowsBetween(-baseline_days, -1)
    )
    volume_status = (
        when(row_count == 0, "MISSING")
        .when(row_count > baseline * VOLUME_TOLERANCE, "HIGH")
        .when(row_count * VOLUME_TOLERANCE < baseline, "LOW")
        .otherwise("OK")
    )
    daily_count = when(day == col("drop"), col("count")).otherwise(0)
    return (
        daily_df.where(day > col("initial"))
        .select("table_name", day, daily_count.alias("row_count"))
        .withColumn("baseline", percentile(row_count, 0.5).over(baseline_window))
        .withColumn("verdict", volume_status)
    )


def _read_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    return union_all(
        df.select(lit(table).alias("table_name"), "extract_date", "update_timestamp")
        for table, df in open_book(spark, source).raw_tables(INCREMENTAL_TABLES).items()
    )
