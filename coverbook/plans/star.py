"""The warehouse star schema: customer dimension, policy fact and status summary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lead,
    lit,
    struct,
    when,
)

from coverbook.frames import estimate_partitions
from coverbook.functions.money import mean_amount, to_cents
from coverbook.functions.times import parse_instant
from coverbook.operators.bloom import split_by_keys
from coverbook.operators.latest import (
    VERSION_ORDER,
    repartition_for_ranking,
    get_ranking_columns,
)
from coverbook.operators.skew import find_hot_keys, fits_broadcast, skew_join
from coverbook.plans.entities import CUSTOMERS
from coverbook.schemas import TOTAL
from coverbook.sources.scratch import materialize


def build_customer_dimension(cleansed_customers: DataFrame) -> DataFrame:
    """Return the latest record for each customer, even if it fails validation."""
    customers_with_id = cleansed_customers.where(col("customer_id").isNotNull())
    return CUSTOMERS.latest(customers_with_id).drop(*VERSION_ORDER)


def build_customer_dimension_for_write(cleansed_customers: DataFrame) -> DataFrame:
    """Run ``build_customer_dimension`` with partitions of bounded size.

    The partition count is sized for customers alone; a join to a larger table would inherit it.
    """
    customers_with_id = cleansed_customers.where(col("customer_id").isNotNull())
    num_partitions = estimate_partitions(customers_with_id.count())
    hot_keys = find_hot_keys(customers_with_id, "customer_id", num_partitions)
    return build_customer_dimension(
        repartition_for_ranking(customers_with_id, hot_keys, num_partitions)
    )


def get_distinct_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs from customer rows at any pipeline stage."""
    return customers.select("customer_id").dropna().distinct()


def policy_fact(
    policies: DataFrame, customers: DataFrame, weigh: DataFrame | None = None
) -> DataFrame:
    """Return current policies that have a matching customer, in the warehouse schema."""
    customer_ids = get_distinct_customer_ids(customers)
    matched = skew_join(
        policies,
        customer_ids,
        "customer_id",
        "semi",
        spread_by="policy_id",
        weigh=weigh,
    )
    return matched.select(*_fact_columns())


def build_policy_fact_from_stored(
    policies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the policy fact from tables that are cheap to rescan, shuffling little more than IDs.

    An anti join on the IDs finds the unknown customers, so only policies that may reference them
    need to be joined.
    """
    if fits_broadcast(get_distinct_customer_ids(customers)):
        return policy_fact(policies, customers)
    policyholder_ids = policies.select("customer_id").distinct()
    unknown_ids = materialize(
        policyholder_ids.join(
            get_distinct_customer_ids(customers), "customer_id", "anti"
        )
    )
    possible_orphans, matched = split_by_keys(policies, unknown_ids, ["customer_id"])
    return matched.select(*_fact_columns()).unionByName(
        policy_fact(possible_orphans, customers)
    )


def build_policy_fact_spans(
    valid_policies: DataFrame,
    customers: DataFrame,
    cutoffs: Sequence[date],
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Build the policy fact as of several ascending extract dates in a single pass.

    Each row is valid for the zero-based cutoff indexes ``since`` to ``until``, inclusive. Rows are
    first reduced to the latest version per policy and cutoff, which bounds the window size.
    The partition count scales with the row count, which is taken from ``weigh`` if provided.
    """
    sizing_df = valid_policies if weigh is None else weigh
    policies_with_id = sizing_df.where(col("policy_id").isNotNull())
    num_partitions = estimate_partitions(policies_with_id.count())
    hot_keys = find_hot_keys(policies_with_id, "policy_id", num_partitions)

    extract_date = col("extract_date")
    is_in_range = extract_date <= lit(cutoffs[-1])
    first_cutoff_index = coalesce(
        *[when(extract_date <= cutoff, i) for i, cutoff in enumerate(cutoffs)]
    )

    versions = valid_policies.where(is_in_range)
    version = struct(*get_ranking_columns(versions.columns, ["policy_id"]))
    window = Window.partitionBy("policy_id").orderBy("since")
    latest_version = F.max("version").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    until = lead("since", default=len(cutoffs)).over(window) - 1
    states = (
        repartition_for_ranking(
            versions.withColumn("since", first_cutoff_index),
            hot_keys,
            num_partitions,
            ["since"],
        )
        .groupBy("policy_id", "since")
        .agg(F.max(version).alias("version"))
        .withColumns({"version": latest_version, "until": until})
        .select("policy_id", "since", "until", "version.*")
    )
    known_customers = (
        customers.where(is_in_range)
        .groupBy("customer_id")
        .agg(F.min(first_cutoff_index).alias("known"))
    )
    return (
        skew_join(
            states,
            known_customers,
            "customer_id",
            spread_by="policy_id",
            weigh=weigh,
            tasks=num_partitions,
        )
        .select(*_fact_columns(), greatest("since", "known").alias("since"), "until")
        .where(col("since") <= col("until"))
    )


def build_status_summary(dated_fact: DataFrame) -> DataFrame:
    """Aggregate policies, exact premiums and distinct customers by processing date and status."""
    total_premium = F.sum("premium_amount")
    summary = dated_fact.groupBy("processing_date", "policy_status").agg(
        count("*").alias("total_policies"),
        total_premium.cast(TOTAL).alias("total_premium_value"),
        mean_amount(total_premium, count("premium_amount")).alias("average_premium"),
        count_distinct("customer_id").alias("distinct_customer_count"),
    )
    return summary.withColumn("summary_date", col("processing_date")).drop(
        "processing_date"
    )


def _fact_columns() -> list[Column | str]:
    return [
        "policy_id",
        "customer_id",
        "coverage_id",
        "policy_status",
        to_cents(col("premium_amount")).alias("premium_amount"),
        "effective_date",
        "end_date",
        parse_instant(col("update_timestamp")).alias("last_update_timestamp"),
    ]
