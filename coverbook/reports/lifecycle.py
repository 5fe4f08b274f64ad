"""Policy lifecycle reports on status transitions, lapses and endorsements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    product,
    struct,
    trunc,
    unix_seconds,
    when,
    year,
)

from coverbook.functions.money import as_total, total
from coverbook.functions.text import recode
from coverbook.functions.times import SECONDS_PER_DAY, utc_day
from coverbook.operators.history import IS_CHANGE, VALID_FROM, mark_changes
from coverbook.operators.ordered import OrderedGroups, previous, running_sum
from coverbook.operators.skew import skew_join
from coverbook.periods import REPORT_DAY, midnight
from coverbook.plans.book import Book, Source, has_status, open_book
from coverbook.plans.entities import ENDORSEMENTS

SURVIVAL_PERIOD_DAYS = 30

# Maps each type of exit from the in-force book to the resulting policy status.
EXIT_STATUSES = {
    "LAPSE": ("LAPSED",),
    "CANCELLATION": ("CANCELLED",),
    "EXPIRY": ("EXPIRED",),
}


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count status transitions by month, with the mean days spent in the previous status.

    A policy's first version counts as a transition from a null status.
    """
    book = open_book(spark, source)
    epoch_seconds = unix_seconds(VALID_FROM)
    statuses_df = book.policy_versions.select("policy_id", VALID_FROM, "policy_status")
    transitions_df = (
        mark_changes(statuses_df, book.hot_policies, ["policy_status"])
        .where(col(IS_CHANGE))
        .scan(
            from_status=previous(col("policy_status")), entered=previous(epoch_seconds)
        )
        .rows()
    )
    return transitions_df.groupBy(
        trunc(utc_day(col(VALID_FROM)), "month").alias("month_start"),
        "from_status",
        col("policy_status").alias("to_status"),
    ).agg(
        count("*").alias("moves"),
        (avg(epoch_seconds - col("entered")) / SECONDS_PER_DAY).alias("mean_days"),
    )


def in_force_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Report signed changes in active policy count and premium by month and movement type.

    Their cumulative sums through any month equal the ACTIVE policies and premium at month end.
    """
    book = open_book(spark, source)
    versions_df = (
        OrderedGroups.of(book.policy_versions, book.hot_policies, [VALID_FROM])
        .scan(before=previous(struct("policy_status", "premium_amount")))
        .rows()
    )
    previous_status = col("before.policy_status")
    is_active = has_status("ACTIVE")
    was_active = previous_status.eqNullSafe("ACTIVE")
    movement = (
        when(is_active & was_active, "PREMIUM_CHANGE")
        .when(is_active & (previous_status == "LAPSED"), "REINSTATEMENT")
        .when(is_active, "ACTIVATION")
        .otherwise(recode(col("policy_status"), EXIT_STATUSES, "OTHER_EXIT"))
    )
    policy_delta = is_active.cast("int") - was_active.cast("int")
    current_premium = as_total(when(is_active, col("premium_amount")))
    previous_premium = as_total(when(was_active, col("before.premium_amount")))
    month = trunc(utc_day(col(VALID_FROM)), "month")
    return (
        versions_df.where((policy_delta != 0) | (current_premium != previous_premium))
        .groupBy(month.alias("month_start"), movement.alias("movement"))
        .agg(
            count("*").alias("events"),
            F.sum(policy_delta).alias("policies"),
            total(current_premium - previous_premium).alias("premium"),
        )
    )


def lapse_survival(
    spark: SparkSession, source: Source, cutoff: date = REPORT_DAY
) -> DataFrame:
    """Compute Kaplan-Meier curves: the share of each yearly cohort not lapsed after each period.

    A policy enters when it first becomes ACTIVE. It is censored if it expires or is cancelled
    before a lapse, or is still in force when the cutoff day begins.
    """
    active_periods_df = _get_first_active_periods(open_book(spark, source), cutoff)
    duration_seconds = unix_seconds("left") - unix_seconds("entered")
    period_counts_df = active_periods_df.groupBy(
        year(utc_day(col("entered"))).alias("entry_year"),
        floor(duration_seconds / (SURVIVAL_PERIOD_DAYS * SECONDS_PER_DAY))
        .cast("int")
        .alias("period_no"),
    ).agg(
        count_if("lapsed").alias("lapsed"), count_if(~col("lapsed")).alias("censored")
    )

    cohort_window = Window.partitionBy("entry_year")
    at_risk = F.sum(col("lapsed") + col("censored")).over(
        cohort_window.orderBy(desc("period_no"))
    )
    survival = product(1 - col("lapsed") / col("at_risk")).over(
        cohort_window.orderBy("period_no")
    )
    return period_counts_df.withColumn("at_risk", at_risk).select(
        "entry_year",
        "period_no",
        "at_risk",
        "lapsed",
        "censored",
        survival.alias("survival"),
    )


def endorsement_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Report endorsements and their effect on premium by month and type.

    Also counts those for unknown policies and those dated outside their policy's term.
    """
    book = open_book(spark, source)
    terms_df = book.policies.select(
        "policy_id", struct("effective_date", "end_date").alias("term")
    )
    endorsements_df = skew_join(
        book.endorsements,
        terms_df,
        "policy_id",
        "left",
        spread_by="endorsement_id",
        weigh=book.raw(ENDORSEMENTS),
    )
    effective_date = col("effective_date")
    premium_change = col("premium_change")
    is_outside_term = (effective_date < col("term.effective_date")) | (
        effective_date > col("term.end_date")
    )
    return endorsements_df.groupBy(
        trunc(effective_date, "month").alias("month_start"), "endorsement_type"
    ).agg(
        count("*").alias("endorsements"),
        count_distinct("policy_id").alias("policies"),
        total(when(premium_change > 0, premium_change)).alias("premium_added"),
        total(when(premium_change < 0, -premium_change)).alias("premium_removed"),
        count_if(col("term").isNull()).alias("unknown_policy"),
        count_if(is_outside_term).alias("outside_term"),
    )


def _get_first_active_periods(book: Book, cutoff: date) -> DataFrame:
    """Return the start and end of each policy's first ACTIVE period, and whether it lapsed."""
    valid_from = col(VALID_FROM)
    cutoff_ts = lit(midnight(cutoff))
    versions_df = book.policy_versions.where(valid_from < cutoff_ts).select(
        "policy_id", valid_from, "policy_status"
    )
    since_activation_df = (
        OrderedGroups.of(versions_df, book.hot_policies, [VALID_FROM])
        .scan(activations=running_sum(has_status("ACTIVE").cast("int")))
        .rows()
        .where(col("activations") > 0)
    )
    exit_ts = F.min(
        when(has_status("LAPSED", "EXPIRED", "CANCELLED"), valid_from).otherwise(
            cutoff_ts
        )
    )
    return since_activation_df.groupBy("policy_id").agg(
        F.min(valid_from).alias("entered"),
        exit_ts.alias("left"),
        exit_ts.eqNullSafe(F.min(when(has_status("LAPSED"), valid_from))).alias(
            "lapsed"
        ),
    )
