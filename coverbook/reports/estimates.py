"""Non-additive metrics, estimated from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from coverbook.plans.book import Source, open_book
from coverbook.sources.catalog import Database, publish_table

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5_000
PERCENTILES = (25, 50, 75, 90, 99)


def build_monthly_customer_sketches(fact_df: DataFrame) -> DataFrame:
    """Build a policy count and a HyperLogLog customer sketch per status and effective month."""
    month = trunc("effective_date", "month").alias("month_start")
    return (
        fact_df.dropna(subset="effective_date")
        .groupBy("policy_status", month)
        .agg(
            count("*").alias("policies"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )


def estimate_customers_by_period(sketches_df: DataFrame) -> DataFrame:
    """Roll up monthly sketches to policy counts and customer estimates by month, year and 'ALL'."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("ALL"),
    )
    estimate = hll_sketch_estimate(hll_union_agg("customers"))
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("policy_status", "period")
        .agg(F.sum("policies").alias("policies"), estimate.alias("approx_customers"))
    )


def approx_distinct_customers(
    spark: SparkSession, source: Source, marts: Database | None = None
) -> DataFrame:
    """Store monthly sketches, and estimate distinct customers by status from the stored copy."""
    sketches_df = build_monthly_customer_sketches(open_book(spark, source).fact)
    return estimate_customers_by_period(
        publish_table(sketches_df, "monthly_customer_sketches", marts)
    )


def approx_premium_quantiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate premium percentiles by product line and status. Each is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        open_book(spark, source)
        .fact_by_product.dropna(subset="premium_amount")
        .groupBy("product_line", "policy_status")
        .agg(
            count("*").alias("policies"),
            percentile_approx("premium_amount", fractions, QUANTILE_ACCURACY).alias(
                "premiums"
            ),
        )
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "premiums")
    return quantiles_df.select(
        "*", explode(percentile_map).alias("percentile", "premium")
    ).select("product_line", "policy_status", "percentile", "policies", "premium")
