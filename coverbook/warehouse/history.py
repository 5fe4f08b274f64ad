"""Policy change history and fact snapshot diffs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from coverbook.periods import PREVIOUS_QUARTER_END
from coverbook.plans.book import Source, open_book
from coverbook.sources.catalog import Database, publish_table

COMPARED_COLUMNS = (
    "customer_id",
    "coverage_id",
    "policy_status",
    "premium_amount",
    "effective_date",
    "end_date",
)


def policy_history(
    spark: SparkSession, source: Source, marts: Database | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of policy holder, status and premium for point-in-time queries.

    Rows are ordered by update time, regardless of when they arrived. Rows without a parseable
    update time can't be ordered and are excluded.
    """
    return publish_table(
        open_book(spark, source).policy_history, "policy_history", marts
    )


def compare_facts(old_fact_df: DataFrame, new_fact_df: DataFrame) -> DataFrame:
    """Return policies ADDED, REMOVED or CHANGED between two snapshots, with the changed columns."""
    old_df = old_fact_df.withColumn("is_new", lit(False))
    return _classify_changes(
        old_df.unionByName(new_fact_df.withColumn("is_new", lit(True)))
    )


def fact_snapshot_diff(
    spark: SparkSession, source: Source, old_through: date = PREVIOUS_QUARTER_END
) -> DataFrame:
    """Diff the fact snapshot as of ``old_through`` against the current snapshot.

    Both are built in a single pass over the raw data. Rows common to both skip the comparison.
    """
    spans_df = open_book(spark, source).fact_spans([old_through, date.max])
    candidates_df = spans_df.where(col("since") == col("until"))
    return _classify_changes(candidates_df.withColumn("is_new", col("since") == 1))


def _classify_changes(snapshots_df: DataFrame) -> DataFrame:
    state = struct(*COMPARED_COLUMNS)
    is_new = col("is_new")
    paired_df = snapshots_df.groupBy("policy_id").agg(
        F.max(when(~is_new, state)).alias("old"),
        F.max(when(is_new, state)).alias("new"),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "ADDED").when(new.isNull(), "REMOVED").otherwise("CHANGED")
    )
    in_both = old.isNotNull() & new.isNotNull()
    changed_columns = [
        when(in_both & ~old[name].eqNullSafe(new[name]), name)
        for name in COMPARED_COLUMNS
    ]
    return paired_df.where(~old.eqNullSafe(new)).select(
        "policy_id",
        change_type.alias("change_type"),
        array_compact(array(*changed_columns)).alias("changed_columns"),
        old["policy_status"].alias("old_status"),
        new["policy_status"].alias("new_status"),
        old["premium_amount"].alias("old_premium"),
        new["premium_amount"].alias("new_premium"),
    )
