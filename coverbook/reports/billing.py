"""Billing reports on premiums due, payments and outstanding balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

from coverbook.functions.money import total
from coverbook.functions.times import utc_day
from coverbook.operators.allocation import AllocationQueue, allocate_fifo
from coverbook.operators.history import join_as_of
from coverbook.operators.ordered import OrderedGroups, running_sum
from coverbook.periods import REPORT_DAY
from coverbook.plans.book import Source, open_book
from coverbook.plans.entities import PAYMENTS, POLICIES, SCHEDULES
from coverbook.plans.settlement import get_arrears, settle_installments
from coverbook.schemas import TOTAL
from coverbook.sources.catalog import Database, publish_table

# Each entry is (label, maximum days overdue); anything older falls in OLDEST_AGING_BUCKET.
AGING_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90))
OLDEST_AGING_BUCKET = "91+"


def installment_settlement(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Classify installments as paid, late or open, matching payments on ``schedule_id``."""
    book = open_book(spark, source)
    return settle_installments(book.schedules, book.payments, report_day)


def arrears_aging(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Sum unpaid premium by aging bucket and policy status (null if the policy wasn't loaded)."""
    book = open_book(spark, source)
    days_overdue = datediff(lit(report_day), "due_date")
    buckets = [
        when(days_overdue <= max_days, label) for label, max_days in AGING_BUCKETS
    ]
    arrears_df = (
        get_arrears(book.schedules, book.payments, report_day)
        .groupBy(
            "policy_id",
            coalesce(*buckets, lit(OLDEST_AGING_BUCKET)).alias("overdue_band"),
        )
        .agg(
            count("*").alias("installments"), F.sum("outstanding").alias("outstanding")
        )
    )
    return (
        arrears_df.join(
            book.fact.select("policy_id", "policy_status"), "policy_id", "left"
        )
        .groupBy("policy_status", "overdue_band")
        .agg(
            F.sum("installments").alias("installments"),
            count("*").alias("policies"),
            total("outstanding").alias("outstanding"),
        )
    )


def policy_ledger(
    spark: SparkSession,
    source: Source,
    marts: Database | None = None,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Build each policy's ledger of premiums due and payments, with a running balance.

    Payments are negative amounts. Within a day, amounts due are ordered before payments.
    """
    book = open_book(spark, source)
    installments_df = book.schedules.select(
        "policy_id", lit("DUE"), "schedule_id", "due_date", "amount_due"
    )
    payments_df = book.settled_payments.select(
        "policy_id",
        lit("PAYMENT"),
        "payment_id",
        utc_day(col("paid_at")),
        -col("amount"),
    )
    entries_df = (
        installments_df.union(payments_df)
        .toDF("policy_id", "entry_type", "entry_id", "entry_date", "amount")
        .where(col("entry_date") <= lit(report_day))
    )
    hot_keys = book.hot_keys("policy_id", SCHEDULES, PAYMENTS)
    ledger_df = (
        OrderedGroups.of(entries_df, hot_keys, ["entry_date", "entry_type", "entry_id"])
        .scan(balance=running_sum(col("amount")))
        .with_columns(balance=col("balance").cast(TOTAL))
        .rows()
    )
    return publish_table(ledger_df, "policy_ledger", marts)


def allocate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each policy's payments to open installments in FIFO order.

    The payment's own ``schedule_id`` is ignored. Any unallocated remainder gets a row with no
    installment.
    """
    book = open_book(spark, source)
    payments_df = book.settled_payments.where(col("amount") > 0)
    installments_df = book.schedules.where(col("amount_due") > 0)
    return allocate_fifo(
        AllocationQueue(
            payments_df, id="payment_id", order=unix_seconds("paid_at"), amount="amount"
        ),
        AllocationQueue(
            installments_df,
            id="schedule_id",
            order=unix_date("due_date"),
            amount="amount_due",
        ),
        book.hot_keys("policy_id", SCHEDULES, PAYMENTS),
    )


def payments_with_policy_state(spark: SparkSession, source: Source) -> DataFrame:
    """Join payments to policy state as of payment time, exposing payments on inactive policies."""
    book = open_book(spark, source)
    payments_df = book.payments.drop("schedule_id", "payment_method")
    return join_as_of(
        payments_df,
        book.policy_history.drop("customer_id"),
        book.hot_keys("policy_id", POLICIES, PAYMENTS),
        event_time="paid_at",
        event_id="payment_id",
    )


def monthly_collections(
    spark: SparkSession, source: Source, marts: Database | None = None
) -> DataFrame:
    """Report attempts, outcomes and collections by month and payment method, with YTD totals.

    A payment counts once, under its latest status, so a reversal reduces the total for the
    original payment month.
    """
    status = col("payment_status")
    month = trunc(utc_day(col("paid_at")), "month").alias("month_start")
    monthly_df = (
        open_book(spark, source)
        .payments.groupBy(month, "payment_method")
        .agg(
            count("*").alias("attempts"),
            count_if(status == "SETTLED").alias("settled"),
            count_if(status == "FAILED").alias("failed"),
            count_if(status == "REVERSED").alias("reversed"),
            total(when(status == "SETTLED", col("amount"))).alias("collected"),
        )
    )
    ytd_window = Window.partitionBy("payment_method", year("month_start")).orderBy(
        "month_start"
    )
    report_df = monthly_df.withColumn(
        "collected_ytd", F.sum("collected").over(ytd_window).cast(TOTAL)
    )
    return publish_table(report_df, "monthly_collections", marts)
