"""Renewal reports: retention rates, upcoming renewals and renewal chains."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from coverbook.functions.money import as_total, total
from coverbook.operators.graph import find_roots
from coverbook.periods import REPORT_DAY
from coverbook.plans.book import Source, has_status, open_book
from coverbook.plans.entities import POLICIES
from coverbook.plans.settlement import get_arrears


def renewal_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention rate and lost premium of expired policies by month and product line."""
    book = open_book(spark, source)
    expired_df = book.fact_by_product.where(has_status("EXPIRED")).dropna(
        subset="end_date"
    )
    is_renewed = col("is_renewed")
    return (
        book.with_renewed(expired_df)
        .groupBy(trunc("end_date", "month").alias("end_month"), "product_line")
        .agg(
            count("*").alias("expired_policies"),
            count_if(is_renewed).alias("renewed_policies"),
            (count_if(is_renewed) / count("*")).alias("retention_rate"),
            total(when(~is_renewed, col("premium_amount"))).alias("lost_premium"),
        )
    )


def renewals_due(
    spark: SparkSession,
    source: Source,
    report_day: date = REPORT_DAY,
    days_ahead: int = 60,
) -> DataFrame:
    """Return active, unrenewed policies that expire soon, with contact details and arrears."""
    book = open_book(spark, source)
    active_df = book.priced_policies.where(has_status("ACTIVE"))
    days_left_df = active_df.withColumn(
        "days_left", datediff("end_date", lit(report_day))
    )
    expiring_df = book.with_renewed(
        days_left_df.where(col("days_left").between(0, days_ahead))
    )
    arrears_df = get_arrears(book.schedules, book.payments, report_day)
    policy_arrears_df = arrears_df.groupBy("policy_id").agg(
        F.sum("outstanding").alias("debt")
    )
    due_df = expiring_df.where(~col("is_renewed")).join(
        policy_arrears_df, "policy_id", "left"
    )
    contacts_df = book.customers.select("customer_id", "full_name", "email")
    return book.join_policies(due_df, contacts_df, "customer_id").select(
        "policy_id",
        "customer_id",
        "full_name",
        "email",
        "end_date",
        "days_left",
        "premium_amount",
        as_total(col("debt")).alias("outstanding"),
    )


def renewal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each policy's original policy and renewal count, or nulls if its chain has a cycle.

    If several renewals name a predecessor for one policy, the lowest endorsement id is used.
    A chain may include policies that are missing from the raw table.
    """
    book = open_book(spark, source)
    edges_df = book.renewals.groupBy("policy_id").agg(
        min_by("prior_policy_id", "endorsement_id")
    )
    root_struct = struct("origin", "steps").alias("walk")
    roots_df = find_roots(edges_df).select(col("node").alias("policy_id"), root_struct)
    is_original = col("walk").isNull()
    original_policy_id = when(is_original, col("policy_id")).otherwise(
        col("walk.origin")
    )
    policies_df = book.valid(POLICIES).select("policy_id").distinct()
    return policies_df.join(roots_df, "policy_id", "left").select(
        "policy_id",
        original_policy_id.alias("original_policy_id"),
        when(is_original, 0).otherwise(col("walk.steps")).cast("int").alias("renewals"),
        original_policy_id.isNull().alias("in_loop"),
    )
