"""Predict how much premium each customer will pay."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, datediff, greatest, lit, when

from coverbook.functions.money import total
from coverbook.functions.times import utc_day
from coverbook.models.forecast import Forecast
from coverbook.models.snapshots import (
    Outlook,
    payment_history_features,
    payment_history_totals,
    build_policy_snapshot,
)
from coverbook.periods import FORECAST_CUTOFF
from coverbook.plans.book import Book, Source, has_status, open_book
from coverbook.plans.entities import CUSTOMERS
from coverbook.plans.star import get_distinct_customer_ids
from coverbook.sources.catalog import Database

# Categories of premium that may be collected during the forecast horizon.
EXPOSURE_COLUMNS = ("scheduled", "applied_for", "overdue", "renewable")

# Error variance grows with exposure. Below roughly this amount it is treated as constant.
TYPICAL_EXPOSURE = 100.0


class PaymentForecast(Forecast):
    """Payment model that estimates collection rates for scheduled, overdue and renewable premium."""

    key = "customer_id"
    score = "expected_amount"
    family = "gaussian"
    # A customer with no exposure is expected to pay nothing.
    has_intercept = False
    decimals = 2

    def subjects(self, horizon: Outlook) -> DataFrame:
        is_pending = has_status("PENDING")
        end_date = col("end_date")
        can_renew = (
            has_status("ACTIVE", "PENDING")
            & ~col("is_renewed")
            & horizon.contains(end_date)
        )
        terms_renewed = datediff(lit(horizon.end), end_date) / col("term_days")
        installments_per_term = greatest("installments", lit(1))
        # A renewal follows the previous term's schedule, with each installment billed in advance.
        billed_share = (
            ceil(terms_renewed * installments_per_term) / installments_per_term
        )
        renewable = (col("premium_amount") * billed_share).try_cast("decimal(18,2)")

        by_customer = build_policy_snapshot(self.book, horizon).groupBy("customer_id")
        exposures = by_customer.agg(
            *payment_history_totals(),
            total(when(~is_pending, col("amount_ahead"))).alias("scheduled"),
            total(when(is_pending, col("amount_ahead"))).alias("applied_for"),
            total("amount_in_grace").alias("overdue"),
            total(when(can_renew, renewable)).alias("renewable"),
        )
        known_customers = get_distinct_customer_ids(
            self.book.as_known_on(horizon.cutoff).raw(CUSTOMERS)
        )
        return exposures.join(known_customers, "customer_id", "semi")

    def features(self) -> dict[str, Column]:
        exposures = {name: col(name) for name in EXPOSURE_COLUMNS}
        mean_days_late = payment_history_features()["mean_days_late"]
        return {
            **exposures,
            "scheduled_by_lateness": exposures["scheduled"] * mean_days_late,
            "renewable_by_lateness": exposures["renewable"] * mean_days_late,
        }

    def weight(self) -> Column:
        total_exposure = sum(map(col, EXPOSURE_COLUMNS))
        return F.pow(TYPICAL_EXPOSURE / (total_exposure + TYPICAL_EXPOSURE), 2)

    def outcomes(self, horizon: Outlook) -> DataFrame:
        return _sum_payments_in_horizon(self.book.as_known_on(horizon.end), horizon)

    def later_outcomes(self) -> DataFrame:
        """Sum each customer's payments during the horizon, including late-arriving records."""
        return _sum_payments_in_horizon(self.book, self.outlook)

    def metrics(self, labelled_scores: DataFrame) -> dict[str, float]:
        summary = labelled_scores.agg(
            avg(F.abs(col(self.score) - col("label"))).alias("mean_absolute_error"),
            avg(self.score).alias("mean_expected"),
            avg("label").alias("mean_paid"),
        )
        return summary.first().asDict()


def predict_customer_payments(
    spark: SparkSession,
    source: Source,
    marts: Database | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Predict the premium that each customer known at the cutoff will pay in the next six months."""
    return PaymentForecast(open_book(spark, source), Outlook(cutoff), marts).run()


def _sum_payments_in_horizon(book: Book, horizon: Outlook) -> DataFrame:
    payments = book.settled_payments.where(horizon.contains(utc_day(col("paid_at"))))
    by_policy = payments.groupBy("policy_id").agg(F.sum("amount").alias("paid"))
    by_customer = by_policy.join(book.policies, "policy_id").groupBy("customer_id")
    return by_customer.agg(F.sum("paid").alias("outcome"))
