"""Point-in-time policy and customer snapshots, used as the input to all forecasts."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from coverbook.functions.money import total
from coverbook.functions.times import utc_day
from coverbook.periods import shift_months
from coverbook.plans.book import Book, has_status

# A policy lapses when an installment is still unpaid this long after its due date.
GRACE_DAYS = 31

# Payment history counts that can be summed across a policyholder's policies.
PAYMENT_HISTORY_COLUMNS = (
    "attempts",
    "failures",
    "paid_installments",
    "days_late",
    "lapses",
    "terms",
)


@dataclass(frozen=True)
class Outlook:
    """A forecast window of ``months`` months after ``cutoff``, the last usable extract date."""

    cutoff: date
    months: int = 6

    @property
    def end(self) -> date:
        return shift_months(self.cutoff, self.months)

    @property
    def days(self) -> int:
        return (self.end - self.cutoff).days

    def previous(self) -> "Outlook":
        """Return the preceding window, whose outcomes are known as of this window's cutoff."""
        return Outlook(shift_months(self.cutoff, -self.months), self.months)

    def contains(self, day: Column) -> Column:
        return (day > lit(self.cutoff)) & (day <= lit(self.end))


def build_policy_snapshot(book: Book, outlook: Outlook) -> DataFrame:
    """Return one row per policy as of the cutoff: term, payment history and future installments."""
    book_at_cutoff = book.as_known_on(outlook.cutoff)
    policies = book_at_cutoff.priced_policies.select(
        "policy_id",
        "customer_id",
        "policy_status",
        "premium_amount",
        "effective_date",
        "end_date",
        (datediff("end_date", "effective_date") + 1).alias("term_days"),
        has_status("LAPSED").cast("int").alias("lapses"),
        lit(1).alias("terms"),
    )
    billing = _aggregate_billing_history(book_at_cutoff, outlook)
    joined = book_at_cutoff.with_renewed(policies).join(billing, "policy_id", "left")
    return joined.fillna(0, billing.columns)


def payment_history_totals() -> list[Column]:
    """Return aggregate expressions that sum payment history across a policyholder's policies."""
    return [F.sum(name).alias(name) for name in PAYMENT_HISTORY_COLUMNS]


def payment_history_features() -> dict[str, Column]:
    """Return payment history rates, smoothed towards a prior when the history is short."""
    return {
        "failure_rate": (col("failures") + 0.3) / (col("attempts") + 3),
        "mean_days_late": (col("days_late") + 3) / (col("paid_installments") + 1.5),
        "lapse_rate": col("lapses") / (col("terms") + 1),
    }


def _aggregate_billing_history(book_at_cutoff: Book, outlook: Outlook) -> DataFrame:
    is_settled = col("payment_status") == "SETTLED"
    attempts = book_at_cutoff.payments.groupBy("schedule_id").agg(
        count("*").alias("attempts"),
        count_if(col("payment_status").isin("FAILED", "REVERSED")).alias("failures"),
        F.min(when(is_settled, utc_day(col("paid_at")))).alias("paid_on"),
    )
    installments = book_at_cutoff.schedules.where("amount_due > 0").join(
        attempts, "schedule_id", "left"
    )

    due_date = col("due_date")
    amount = col("amount_due")
    is_unpaid = col("paid_on").isNull()
    days_overdue = datediff(lit(outlook.cutoff), due_date)
    in_grace = is_unpaid & days_overdue.between(0, GRACE_DAYS)
    is_upcoming = is_unpaid & outlook.contains(due_date)
    can_lapse_in_window = is_upcoming & (
        due_date <= lit(outlook.end - timedelta(days=GRACE_DAYS))
    )
    days_late = least(greatest(datediff("paid_on", due_date), lit(0)), lit(GRACE_DAYS))
    return installments.groupBy("policy_id").agg(
        count("*").alias("installments"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        count("paid_on").alias("paid_installments"),
        F.sum(days_late).alias("days_late"),
        count_if(in_grace).alias("in_grace"),
        F.max(when(in_grace, days_overdue)).alias("days_in_grace"),
        F.sum(when(in_grace, col("failures"))).alias("failures_in_grace"),
        count_if(can_lapse_in_window).alias("chances_to_lapse"),
        total(when(in_grace, amount)).alias("amount_in_grace"),
        total(when(is_upcoming, amount)).alias("amount_ahead"),
    )
