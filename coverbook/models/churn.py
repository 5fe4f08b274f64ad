"""Predict which customers will churn, meaning they will have no active policy."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, log, log1p, when

from coverbook.models.forecast import Forecast
from coverbook.models.snapshots import (
    Outlook,
    payment_history_features,
    payment_history_totals,
    build_policy_snapshot,
)
from coverbook.periods import FORECAST_CUTOFF
from coverbook.plans.book import Source, has_status, open_book
from coverbook.plans.entities import CUSTOMERS
from coverbook.plans.star import get_distinct_customer_ids
from coverbook.sources.catalog import Database


class ChurnForecast(Forecast):
    """Customer churn model, with features for both causes of churn: non-renewal and lapse."""

    key = "customer_id"
    score = "churn_probability"
    shown = ("active_policies",)

    def subjects(self, horizon: Outlook) -> DataFrame:
        is_active = has_status("ACTIVE")
        is_pending = has_status("PENDING")
        covers_horizon_end = col("end_date") >= lit(horizon.end)
        starts_in_horizon = is_pending & horizon.contains(col("effective_date"))
        by_customer = build_policy_snapshot(self.book, horizon).groupBy("customer_id")
        customer_stats = by_customer.agg(
            *payment_history_totals(),
            count_if(is_active).alias("active_policies"),
            count_if(is_active & covers_horizon_end).alias("lasting"),
            count_if(
                is_active & covers_horizon_end & (col("chances_to_lapse") == 0)
            ).alias("paid_up"),
            count_if(starts_in_horizon & covers_horizon_end).alias("starting"),
            count_if("is_renewed").alias("renewals"),
            F.max(when(is_active, col("days_in_grace"))).alias("days_in_grace"),
            F.max(when(is_active, col("term_days"))).alias("longest_term"),
        )
        known_customers = get_distinct_customer_ids(
            self.book.as_known_on(horizon.cutoff).raw(CUSTOMERS)
        )
        return customer_stats.where("active_policies > 0").join(
            known_customers, "customer_id", "semi"
        )

    def features(self) -> dict[str, Column]:
        must_renew = col("lasting") + col("starting") == 0
        # Terms that fit into the horizon twice, with a 30-day tolerance, need a second renewal.
        has_short_terms = 2 * col("longest_term") <= self.outlook.days + 30
        return {
            **payment_history_features(),
            "must_renew": must_renew,
            "chances_to_renew": when(must_renew, log("active_policies")),
            "must_renew_often": must_renew & has_short_terms,
            "log_lasting": log1p(least("lasting", lit(4))),
            "has_paid_up_cover": col("paid_up") > 0,
            "renewal_rate": col("renewals") / (col("terms") + 1),
            "log_days_in_grace": log1p("days_in_grace") / col("active_policies"),
        }

    def outcomes(self, horizon: Outlook) -> DataFrame:
        active_policies = self.book.as_known_on(horizon.end).policies.where(
            has_status("ACTIVE")
        )
        return get_distinct_customer_ids(active_policies).withColumn(
            "outcome", lit("stayed")
        )

    def label(self) -> Column:
        return col("outcome").isNull()


def predict_customer_churn(
    spark: SparkSession,
    source: Source,
    marts: Database | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Predict the six-month churn probability of each customer active at the cutoff."""
    return ChurnForecast(open_book(spark, source), Outlook(cutoff), marts).run()
