"""Estimate each customer's remaining lifetime value to the insurer."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    exp,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from coverbook.functions.money import total
from coverbook.functions.times import utc_day
from coverbook.operators.skew import skew_join
from coverbook.periods import OPEN_END_DATE, REPORT_DAY
from coverbook.plans.book import Book, Source, has_status, open_book
from coverbook.sources.catalog import Database, publish_table
from coverbook.sources.scratch import materialize

DAYS_PER_YEAR = 365.25

# The number of expected early exits at which a customer's own history gets 50% weight in their
# risk factor. Below this, the experience of their product lines carries more weight.
CREDIBILITY = 1.0


def customer_lifetime_value(
    spark: SparkSession,
    source: Source,
    marts: Database | None = None,
    valuation_day: date = REPORT_DAY,
    discount_rate: float = 0.05,
) -> DataFrame:
    """Compute each customer's premium paid to date and the present value of future premiums.

    ``scheduled_value`` covers the installments scheduled for in-force policies, and
    ``renewal_value`` covers all future terms. Both allow for early exit by lapse or cancellation.
    Exit and renewal rates come from each product line's experience up to the valuation day. The
    exit rate is scaled by ``risk_factor``, which reflects the customer's own history. All values
    are premium income, since the source has no claims or costs.
    """
    book = open_book(spark, source).as_known_on(valuation_day)
    policies = _with_rates(materialize(_policy_experience(book, valuation_day)))

    # Continuous decay rate of future cash flows, combining discounting and early exits.
    decay_rate = col("exit_rate") * col("risk_factor") + math.log1p(discount_rate)
    scheduled_value = col("planned") * exp(-decay_rate * col("years_to_pay"))
    renewal_value = _renewal_value(decay_rate, valuation_day)
    in_force = col("in_force")
    customer_values = policies.groupBy("customer_id").agg(
        count_if(in_force).alias("policies_in_force"),
        F.round(F.max("risk_factor"), 4).alias("risk_factor"),
        total("paid").alias("paid_to_date"),
        total(when(in_force, scheduled_value)).alias("scheduled_value"),
        total(when(in_force, renewal_value)).alias("renewal_value"),
    )
    remaining_value = (col("scheduled_value") + col("renewal_value")).cast(
        "decimal(18,2)"
    )
    customer_values = customer_values.withColumn("remaining_value", remaining_value)
    return publish_table(customer_values, "customer_lifetime_value", marts)


def _renewal_value(decay_rate: Column, valuation_day: date) -> Column:
    """Value all future terms as a geometric series, assuming premium is paid evenly over each."""
    term_years = _years_between(date_add("end_date", 1), col("effective_date"))
    term_decay = exp(-decay_rate * term_years)
    term_value = col("premium_amount") * (1 - term_decay) / (decay_rate * term_years)
    decay_to_expiry = exp(
        -decay_rate * _years_between(col("end_date"), lit(valuation_day))
    )
    renewal_rate = col("renewal_rate")
    can_renew = (
        ~col("is_renewed") & (col("end_date") < OPEN_END_DATE) & (term_years > 0)
    )
    return when(
        can_renew,
        decay_to_expiry * renewal_rate * term_value / (1 - renewal_rate * term_decay),
    )


def _policy_experience(book: Book, valuation_day: date) -> DataFrame:
    """Return one row per policy with its time at risk, exit status, and paid and scheduled premium."""
    scheduled = when(col("due_date") > lit(valuation_day), col("amount_due"))
    days_to_pay = try_divide(
        F.sum(scheduled * datediff("due_date", lit(valuation_day))), F.sum(scheduled)
    )
    schedule_totals = book.schedules.groupBy("policy_id").agg(
        F.sum(scheduled).alias("planned"),
        (days_to_pay / DAYS_PER_YEAR).alias("years_to_pay"),
    )
    payment_totals = book.settled_payments.groupBy("policy_id").agg(
        F.sum("amount").alias("paid")
    )

    is_early_exit = has_status("LAPSED", "CANCELLED")
    exit_date = when(is_early_exit, utc_day(col("last_update_timestamp")))
    years_at_risk = _years_between(
        least(exit_date, "end_date", lit(valuation_day)), col("effective_date")
    )
    has_ended = coalesce(col("end_date") < lit(valuation_day), lit(False))
    return (
        book.with_renewed(book.fact_by_product)
        .join(schedule_totals, "policy_id", "left")
        .join(payment_totals, "policy_id", "left")
        .withColumns(
            {
                "product_line": coalesce("product_line", lit("")),
                "in_force": has_status("ACTIVE", "PENDING") & ~has_ended,
                "left_early": is_early_exit,
                "years_at_risk": years_at_risk,
            }
        )
    )


def _with_rates(policies: DataFrame) -> DataFrame:
    """Add annual ``exit_rate`` and ``renewal_rate`` by product line, and ``risk_factor`` by customer.

    Each rate is smoothed with one pseudo-observation to keep it strictly within its bounds.
    """
    is_expired = has_status("EXPIRED")
    exit_count = count_if("left_early")
    renewal_count = count_if(is_expired & col("is_renewed"))
    line_rates = policies.groupBy("product_line").agg(
        ((exit_count + 0.1) / (F.sum("years_at_risk") + 1)).alias("exit_rate"),
        ((renewal_count + 0.5) / (count_if(is_expired) + 1)).alias("renewal_rate"),
    )
    with_line_rates = skew_join(
        policies, materialize(line_rates), "product_line", spread_by="policy_id"
    )
    expected_exits = F.sum(col("exit_rate") * col("years_at_risk"))
    risk_factors = with_line_rates.groupBy("customer_id").agg(
        ((exit_count + CREDIBILITY) / (expected_exits + CREDIBILITY)).alias(
            "risk_factor"
        )
    )
    return skew_join(
        with_line_rates,
        risk_factors,
        "customer_id",
        spread_by="policy_id",
        weigh=policies,
    )


def _years_between(end: Column, start: Column) -> Column:
    """Return the years from ``start`` to ``end``, or 0 if either is null or ``end`` is earlier."""
    return greatest(datediff(end, start), lit(0)) / DAYS_PER_YEAR
