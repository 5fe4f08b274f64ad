"""Predict which active policies will lapse."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log1p, struct

from coverbook.models.forecast import Forecast
from coverbook.models.snapshots import (
    PAYMENT_HISTORY_COLUMNS,
    Outlook,
    payment_history_features,
    payment_history_totals,
    build_policy_snapshot,
)
from coverbook.operators.skew import skew_join
from coverbook.periods import FORECAST_CUTOFF
from coverbook.plans.book import Source, has_status, open_book
from coverbook.plans.entities import POLICIES
from coverbook.sources.catalog import Database
from coverbook.sources.scratch import materialize


class LapseForecast(Forecast):
    """Policy lapse model based on outstanding installments and the customer's payment history."""

    key = "policy_id"
    score = "lapse_probability"

    def subjects(self, horizon: Outlook) -> DataFrame:
        policies = materialize(build_policy_snapshot(self.book, horizon))
        customer_history = policies.groupBy("customer_id").agg(
            struct(*payment_history_totals()).alias("holder")
        )
        active = policies.where(has_status("ACTIVE"))
        joined = skew_join(
            active, customer_history, "customer_id", "left", spread_by="policy_id"
        )
        # Fall back to the policy's own payment history if it has no customer.
        return joined.withColumns(
            {name: coalesce(f"holder.{name}", name) for name in PAYMENT_HISTORY_COLUMNS}
        )

    def features(self) -> dict[str, Column]:
        return {
            **payment_history_features(),
            "can_lapse": col("chances_to_lapse") + col("in_grace") > 0,
            "log_chances": log1p("chances_to_lapse"),
            "is_in_grace": col("in_grace") > 0,
            "log_days_in_grace": log1p("days_in_grace"),
            "failed_in_grace": col("failures_in_grace") > 0,
            "is_billed_elsewhere": col("installments") == 0,
        }

    def outcomes(self, horizon: Outlook) -> DataFrame:
        lapses = self.book.valid(POLICIES).where(has_status("LAPSED"))
        lapses_in_horizon = lapses.where(horizon.contains(col("extract_date")))
        return (
            lapses_in_horizon.select("policy_id")
            .distinct()
            .withColumn("outcome", lit(1))
        )


def predict_policy_lapse(
    spark: SparkSession,
    source: Source,
    marts: Database | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Predict the probability that each policy active at the cutoff lapses within six months."""
    return LapseForecast(open_book(spark, source), Outlook(cutoff), marts).run()
