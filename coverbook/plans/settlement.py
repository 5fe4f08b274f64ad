"""Installment settlement: match payments to billed installments and compute balances."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, when

from coverbook.functions.money import as_total
from coverbook.functions.times import utc_day
from coverbook.schemas import AMOUNT


def is_billed(report_day: date) -> Column:
    """Check whether an installment has a positive amount due on or before ``report_day``."""
    return (col("amount_due") > 0) & (col("due_date") <= lit(report_day))


def is_received(report_day: date) -> Column:
    """Check whether a payment references an installment and settled on or before ``report_day``."""
    is_paid_by_cutoff = utc_day(col("paid_at")) <= lit(report_day)
    return (
        (col("payment_status") == "SETTLED")
        & col("schedule_id").isNotNull()
        & is_paid_by_cutoff
    )


def with_outstanding(installments: DataFrame) -> DataFrame:
    """Add the ``outstanding`` balance, treating a null ``amount_paid`` as 0."""
    paid = as_total(col("amount_paid"))
    outstanding = greatest(col("amount_due") - paid, lit(0)).cast(AMOUNT)
    return installments.withColumns({"amount_paid": paid, "outstanding": outstanding})


def settle_installments(
    schedules: DataFrame, payments: DataFrame, report_day: date
) -> DataFrame:
    """Return each billed installment with its amount paid, balance, settled date and days late.

    Payments are pre-aggregated by installment and day, so the running total's window has at
    most one row per day.
    """
    billed = schedules.where(is_billed(report_day)).drop("installment_no")
    running_window = Window.partitionBy("schedule_id").orderBy("paid_on")
    receipts = (
        payments.where(is_received(report_day))
        .groupBy("schedule_id", utc_day(col("paid_at")).alias("paid_on"))
        .agg(F.sum("amount").alias("paid"))
        .withColumn("paid", F.sum("paid").over(running_window))
    )
    fully_paid_date = when(col("paid") >= col("amount_due"), col("paid_on"))
    installments = (
        billed.join(receipts, "schedule_id", "left")
        .groupBy(*billed.columns)
        .agg(
            F.max("paid").alias("amount_paid"),
            F.min(fully_paid_date).alias("settled_date"),
        )
    )
    days_past_due = datediff(coalesce("settled_date", lit(report_day)), "due_date")
    return with_outstanding(installments).select(
        *billed.columns,
        "amount_paid",
        "outstanding",
        "settled_date",
        greatest(days_past_due, lit(0)).alias("days_late"),
    )


def get_arrears(
    schedules: DataFrame, payments: DataFrame, report_day: date
) -> DataFrame:
    """Return billed installments that are not fully paid, with their ``outstanding`` balances."""
    receipts = payments.where(is_received(report_day)).groupBy("schedule_id")
    paid = receipts.agg(F.sum("amount").alias("amount_paid"))
    billed = schedules.where(is_billed(report_day))
    return with_outstanding(billed.join(paid, "schedule_id", "left")).where(
        "outstanding > 0"
    )
