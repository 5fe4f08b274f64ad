"""Reports on the size and composition of the policy portfolio."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    grouping_id,
    lag,
    last_day,
    least,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from coverbook.frames import filter_without_pushdown
from coverbook.functions.money import as_total, to_cents, total
from coverbook.functions.times import months_since, parse_day
from coverbook.operators.intervals import forward_fill, split_by_month
from coverbook.operators.latest import get_latest_by_key
from coverbook.periods import (
    FIRST_REPORT_MONTH,
    LAST_REPORT_MONTH,
    OPEN_END_DATE,
    REPORT_DAY,
    month_start,
)
from coverbook.plans.book import Source, has_status, open_book
from coverbook.plans.entities import POLICIES
from coverbook.sources.catalog import Database, publish_table


def quarterly_enrollment_report(
    spark: SparkSession, source: Source, marts: Database | None = None
) -> DataFrame:
    """Report policies, customers and premium by effective quarter, product line and status.

    A customer is new in the quarter of their earliest policy. Policies are pre-aggregated by
    customer and report dimensions, so window partitions stay small even for the largest customer.
    """
    dimensions = ["quarter_start", "product_line", "policy_status"]
    holdings_df = (
        open_book(spark, source)
        .fact_by_product.withColumn("quarter_start", trunc("effective_date", "quarter"))
        .groupBy("customer_id", *dimensions)
        .agg(count("*").alias("policies"), F.sum("premium_amount").alias("premium"))
        .withColumn(
            "first_quarter",
            F.min("quarter_start").over(Window.partitionBy("customer_id")),
        )
    )
    report_df = holdings_df.groupBy(*dimensions).agg(
        F.sum("policies").alias("enrollments"),
        count("*").alias("customers"),
        count_if(col("quarter_start") == col("first_quarter")).alias("new_customers"),
        total("premium").alias("total_premium"),
    )
    return publish_table(report_df, "quarterly_enrollment_report", marts)


def portfolio_cube(
    spark: SparkSession, source: Source, marts: Database | None = None
) -> DataFrame:
    """Build a cube of policies, customers and premium by product line, country and status.

    ``total_level`` is the grouping id, which distinguishes a subtotal from a real null. It adds
    4 if product line is rolled up, 2 for country and 1 for status.
    """
    book = open_book(spark, source)
    policies_df = book.with_product_line(book.priced_policies)
    holdings_df = policies_df.groupBy(
        "customer_id", "product_line", "policy_status"
    ).agg(count("*").alias("policies"), F.sum("premium_amount").alias("premium"))
    dimensions = ["product_line", "country", "policy_status"]
    cube_df = (
        holdings_df.join(book.customers.select("customer_id", "country"), "customer_id")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("policies").alias("policies"),
            count_distinct("customer_id").alias("customers"),
            total("premium").alias("total_premium"),
        )
        .select("total_level", *dimensions, "policies", "customers", "total_premium")
    )
    return publish_table(cube_df, "portfolio_cube", marts)


def earned_premium(
    spark: SparkSession,
    source: Source,
    first_month: date = FIRST_REPORT_MONTH,
    last_month: date = LAST_REPORT_MONTH,
) -> DataFrame:
    """Compute exposure days and earned premium by month and product line.

    Premium is earned daily, pro rata over the policy term. Lifetime policies have no term to
    prorate over and are excluded. Policies with the same term are aggregated before prorating.
    """
    fact_df = open_book(spark, source).fact_by_product
    terms_df = (
        fact_df.where(
            has_status("ACTIVE", "EXPIRED") & (col("end_date") != OPEN_END_DATE)
        )
        .dropna(subset=["premium_amount", "effective_date"])
        .groupBy("product_line", "effective_date", "end_date")
        .agg(count("*").alias("policies"), F.sum("premium_amount").alias("premium"))
    )
    daily_premium = col("premium").cast("double") / (
        datediff("end_date", "effective_date") + 1
    )
    monthly_df = split_by_month(
        terms_df.withColumn("per_day", daily_premium),
        "effective_date",
        "end_date",
        first_month,
        last_month,
    )
    return monthly_df.groupBy("month_start", "product_line").agg(
        F.sum("policies").alias("policies"),
        F.sum(col("policies") * col("days_in_month")).alias("exposure_days"),
        F.sum(col("per_day") * col("days_in_month")).alias("earned_premium"),
    )


def unearned_premium_reserve(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Sum the premium of active policies that covers days after ``report_day``, by product line.

    Each policy's amount is rounded to cents, as a refund would be. Lifetime policies are excluded.
    """
    fact_df = open_book(spark, source).fact_by_product
    end_date = col("end_date")
    unexpired_df = fact_df.where(
        has_status("ACTIVE") & (end_date > report_day) & (end_date < OPEN_END_DATE)
    )
    term_days = datediff(end_date, "effective_date") + 1
    remaining_days = least(datediff(end_date, lit(report_day)), term_days)
    unearned = F.round(col("premium_amount") * remaining_days / term_days, 2)
    return (
        unexpired_df.dropna(subset=["premium_amount", "effective_date"])
        .groupBy("product_line")
        .agg(
            count("*").alias("policies"),
            total("premium_amount").alias("written_premium"),
            total(unearned).alias("unearned_premium"),
        )
    )


def month_end_book(
    spark: SparkSession,
    source: Source,
    first_month: date = FIRST_REPORT_MONTH,
    last_month: date = LAST_REPORT_MONTH,
) -> DataFrame:
    """Build month-end snapshots of policy count, customer count and premium by status.

    Uses running sums of monthly deltas instead of copying every policy for each month, so the
    cost scales with the number of changes and window partitions hold at most one row per month.
    """
    start_month = month_start(first_month)
    last_month_index = months_since(lit(last_month), start_month)
    deltas_df = _compute_monthly_deltas(
        open_book(spark, source).valid(POLICIES), start_month, last_month
    )

    group_columns = ["policy_status", "customer_id"]
    by_customer_df = deltas_df.groupBy(*group_columns, "month").agg(
        F.sum("policies").alias("policies"), F.sum("premium").alias("premium")
    )
    policy_count = F.sum("policies").over(
        Window.partitionBy(*group_columns).orderBy("month")
    )
    membership_delta = (policy_count > 0).cast("int") - (
        policy_count - col("policies") > 0
    ).cast("int")
    customer_delta = when(col("customer_id").isNotNull(), membership_delta).otherwise(0)

    measures = ("policies", "customers", "premium")
    cumulative_window = Window.partitionBy("policy_status").orderBy("month")
    running_totals_df = (
        by_customer_df.withColumn("customers", customer_delta)
        .groupBy("policy_status", "month")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
    )
    snapshots_df = forward_fill(
        running_totals_df,
        ["policy_status"],
        "month",
        "report_month",
        last=last_month_index,
    )
    return snapshots_df.where(col("policies") > 0).select(
        last_day(add_months(lit(start_month), "report_month")).alias("month_end"),
        "policy_status",
        "policies",
        "customers",
        as_total(col("premium")).alias("total_premium"),
    )


def _compute_monthly_deltas(
    valid_policies_df: DataFrame, start_month: date, last_month: date
) -> DataFrame:
    """Emit the closing state (+1) and previous state (-1) for each policy and month with versions.

    Months are indexed from ``start_month``; earlier versions belong to month 0.
    """
    update_date = col("written_on")
    dated_df = valid_policies_df.withColumn(
        "written_on", parse_day(col("update_timestamp"))
    )
    before_cutoff_df = filter_without_pushdown(
        dated_df, update_date < lit(month_start(last_month, 1))
    )
    versions_df = before_cutoff_df.withColumn(
        "month", greatest(months_since(update_date, start_month), lit(0))
    )
    premium = to_cents(col("premium_amount")).alias("premium")
    state = struct("policy_status", "customer_id", premium)
    previous_state = lag(state).over(Window.partitionBy("policy_id").orderBy("month"))
    sign = 1 - 2 * col("has_left")
    return (
        get_latest_by_key(versions_df, ["policy_id", "month"])
        .select("month", array(state, previous_state).alias("states"))
        .select("month", posexplode("states").alias("has_left", "state"))
        .where(col("state").isNotNull())
        .select("month", "state.*", sign.alias("policies"))
        .withColumn("premium", col("premium") * col("policies"))
    )
