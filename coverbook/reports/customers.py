"""Customer reports on demographics, policy holdings and payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from coverbook.frames import join_null_safe
from coverbook.functions.money import total
from coverbook.functions.times import completed_years
from coverbook.operators.intervals import merge_day_ranges
from coverbook.periods import REPORT_DAY
from coverbook.plans.book import Book, Source, has_status, open_book
from coverbook.sources.catalog import Database, publish_table

REGION_COLUMNS = ("country", "state_province")


def customer_demographics(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Report customers and their active policies and premium by region, gender and age decade."""
    book = open_book(spark, source)
    age = completed_years(col("date_of_birth"), report_day)
    return (
        book.customers.join(_aggregate_active_policies(book), "customer_id", "left")
        .groupBy(*REGION_COLUMNS, "gender", (age - age % 10).alias("age_band"))
        .agg(
            count("*").alias("customers"),
            count("active_policies").alias("active_customers"),
            coalesce(F.sum("active_policies"), lit(0)).alias("active_policies"),
            total("active_premium").alias("active_premium"),
        )
    )


def top_customers(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return each region's top customers by active premium, with their share of its total.

    Spark also applies the rank limit before the shuffle, so no task sorts a whole region.
    """
    book = open_book(spark, source)
    policyholders_df = _aggregate_active_policies(book).where(col("active_premium") > 0)
    with_region_df = policyholders_df.join(
        book.customers.select("customer_id", *REGION_COLUMNS), "customer_id"
    )
    region_totals_df = with_region_df.groupBy(*REGION_COLUMNS).agg(
        F.sum("active_premium").alias("region_premium")
    )

    rank_window = Window.partitionBy(*REGION_COLUMNS).orderBy(
        desc("active_premium"), "customer_id"
    )
    ranked_df = with_region_df.withColumn("place", row_number().over(rank_window))
    share = col("active_premium").cast("double") / col("region_premium").cast("double")
    return join_null_safe(
        ranked_df.where(col("place") <= places), region_totals_df, REGION_COLUMNS
    ).select(
        *REGION_COLUMNS,
        "place",
        "customer_id",
        "active_premium",
        share.alias("region_share")
    )


def customer_overview(
    spark: SparkSession, source: Source, marts: Database | None = None
) -> DataFrame:
    """Return one row per customer with holdings, payments to date and endorsement count.

    Payments and endorsements are aggregated per policy, and policies per customer, before each
    join. This keeps every join one-to-one and avoids double counting.
    """
    book = open_book(spark, source)
    payment_totals_df = book.settled_payments.groupBy("policy_id").agg(
        F.sum("amount").alias("paid"), F.max("paid_at").alias("paid_at")
    )
    endorsement_counts_df = book.endorsements.groupBy("policy_id").agg(
        count("*").alias("endorsements")
    )
    is_active = has_status("ACTIVE")
    holdings_df = (
        book.priced_policies.join(payment_totals_df, "policy_id", "left")
        .join(endorsement_counts_df, "policy_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("policies"),
            count_if(is_active).alias("active_policies"),
            count_if(has_status("LAPSED")).alias("lapsed_policies"),
            total(when(is_active, col("premium_amount"))).alias("active_premium"),
            F.min("effective_date").alias("first_effective_date"),
            total("paid").alias("total_paid"),
            F.max("paid_at").alias("last_paid_at"),
            F.sum("endorsements").alias("endorsements"),
        )
    )
    names_df = book.customers.select("customer_id", "full_name")
    overview_df = names_df.join(holdings_df, "customer_id", "left").fillna(0)
    return publish_table(overview_df, "customer_overview", marts)


def cover_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's continuous coverage periods, with the gap in days before each."""
    policies_df = open_book(spark, source).fact.where(has_status("ACTIVE", "EXPIRED"))
    terms_df = policies_df.dropna(subset=["effective_date", "end_date"])
    periods_df = merge_day_ranges(terms_df, "customer_id", "effective_date", "end_date")
    return periods_df.withColumnRenamed("ranges", "policies")


def _aggregate_active_policies(book: Book) -> DataFrame:
    """Aggregate active policies per customer. The later dimension join drops unknown customers."""
    return (
        book.priced_policies.where(has_status("ACTIVE"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_policies"),
            total("premium_amount").alias("active_premium"),
        )
    )
