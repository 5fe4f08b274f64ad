"""Reconciliation of policy premiums against schedules and endorsements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from coverbook.frames import union_all
from coverbook.functions.money import total
from coverbook.plans.book import Source, has_status, open_book
from coverbook.schemas import TOTAL


def reconcile_premium_to_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each active or expired policy's premium with its installments and endorsements.

    A mismatch means reports built on different source tables will conflict. All three inputs
    share one aggregation, so a master policy's installments are combined before the shuffle.
    """
    book = open_book(spark, source)
    policies_df = book.fact.where(has_status("ACTIVE", "EXPIRED"))
    endorsements_df = book.endorsements.where(
        ~col("endorsement_type").eqNullSafe("RENEWAL")
    )
    input_dfs = [
        policies_df.select("policy_id", "premium_amount", lit(True).alias("is_listed")),
        book.schedules.select("policy_id", "amount_due"),
        endorsements_df.select("policy_id", "premium_change"),
    ]
    premium = F.max("premium_amount")
    scheduled = total("amount_due")
    endorsed = total("premium_change")
    discrepancy = (premium - scheduled - endorsed).cast(TOTAL)
    match_status = (
        when(premium.isNull(), "NO_PREMIUM")
        .when(count("amount_due") == 0, "NO_SCHEDULE")
        .when(discrepancy == 0, "MATCHED")
        .otherwise("MISMATCH")
    )
    by_policy = union_all(input_dfs).groupBy("policy_id")
    reconciled_df = by_policy.agg(
        premium.alias("premium_amount"),
        scheduled.alias("scheduled"),
        endorsed.alias("endorsed"),
        discrepancy.alias("unexplained"),
        match_status.alias("verdict"),
        F.max("is_listed").alias("is_listed"),
    )
    return reconciled_df.where("is_listed").drop("is_listed")
