"""Checks for policies where deduplicating to the latest valid row is unreliable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from coverbook.operators.skew import skew_join
from coverbook.plans.book import Book, Source, open_book
from coverbook.plans.entities import POLICIES


def conflicting_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Find valid versions of a policy with the same update timestamp but different values.

    Duplicates that differ only in ``extract_date`` are not conflicts. Where ``is_newest`` is
    true, the tie-breaker alone determines which variant appears in the warehouse.
    """
    book = open_book(spark, source)
    versions_df = book.valid(POLICIES).drop("extract_date")
    conflicts_df = (
        versions_df.groupBy(*versions_df.columns)
        .count()
        .groupBy("policy_id", "update_timestamp")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .where(col("variants") > 1)
    )
    is_latest = col("update_timestamp").eqNullSafe(col("kept_timestamp"))
    return _with_latest_timestamp(conflicts_df, book).select(
        *conflicts_df.columns, is_latest.alias("is_newest")
    )


def stale_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Find policies that are STALE or MISSING downstream because newer rows were quarantined."""
    book = open_book(spark, source)
    rejected_df = POLICIES.rejected(book.cleansed(POLICIES)).dropna(subset="policy_id")
    timestamps_df = _with_latest_timestamp(
        rejected_df.groupBy("policy_id", "update_timestamp").count(), book
    )

    rejected_ts = col("update_timestamp")
    latest_valid_ts = col("kept_timestamp")
    is_missing = col("is_kept").isNull()
    is_newer = coalesce(rejected_ts > latest_valid_ts, rejected_ts.isNotNull())
    issue_type = when(is_missing, "MISSING").otherwise("STALE").alias("problem")
    return (
        timestamps_df.where(is_missing | is_newer)
        .groupBy("policy_id", issue_type, latest_valid_ts)
        .agg(
            F.max(rejected_ts).alias("rejected_timestamp"),
            F.sum("count").alias("blocking_rows"),
        )
    )


def _with_latest_timestamp(df: DataFrame, book: Book) -> DataFrame:
    """Add the timestamp of each policy's latest valid row; ``is_kept`` is null if it has none."""
    latest = book.valid(POLICIES).groupBy("policy_id")
    latest = latest.agg(
        F.max("update_timestamp").alias("kept_timestamp"), lit(True).alias("is_kept")
    )
    return skew_join(
        df,
        latest,
        "policy_id",
        "left",
        spread_by="update_timestamp",
        weigh=book.raw(POLICIES),
    )
