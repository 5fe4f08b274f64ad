"""Data quality checks for rows dropped before the warehouse and for orphaned foreign keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from coverbook.frames import create_literal_df, union_all
from coverbook.functions.money import as_total, to_cents, total
from coverbook.operators.latest import get_ranking_columns
from coverbook.operators.rules import is_valid
from coverbook.plans.book import Source, open_book
from coverbook.plans.entities import CUSTOMERS, POLICIES
from coverbook.plans.star import get_distinct_customer_ids
from coverbook.schemas import CONTROL_TOTAL, INT, STRING, get_key_column, build_schema

ROW_OUTCOMES = ("QUARANTINED", "SUPERSEDED", "NO_CUSTOMER", "LOADED")

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("policies_raw", "customer_id", "customers_raw"),
    ("policies_raw", "coverage_id", "coverages_raw"),
    ("payments_raw", "schedule_id", "schedules_raw"),
    ("schedules_raw", "policy_id", "policies_raw"),
    ("payments_raw", "policy_id", "policies_raw"),
    ("endorsements_raw", "policy_id", "policies_raw"),
    ("endorsements_raw", "prior_policy_id", "policies_raw"),
)


def reconcile_raw_to_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile raw policy row counts and premiums across the four load outcomes.

    A single aggregation returns each policy's totals and latest row; superseded rows are the
    difference. Premiums that can't be represented as exact decimals are counted, not summed.
    """
    book = open_book(spark, source)
    cleansed_df = book.cleansed(POLICIES)
    cents = to_cents(col("premium_amount"))
    # Group all rejected rows under a null policy_id.
    valid_policy_id = when(is_valid(POLICIES.rules), col("policy_id")).alias(
        "policy_id"
    )
    policies_df = cleansed_df.groupBy(valid_policy_id).agg(
        count("*").alias("rows"),
        total(cents, CONTROL_TOTAL).alias("premium"),
        count_if(cents.isNull()).alias("unusable"),
        F.max(struct(*get_ranking_columns(cleansed_df.columns, ["policy_id"]))).alias(
            "kept"
        ),
    )
    customer_ids_df = get_distinct_customer_ids(book.raw(CUSTOMERS)).withColumn(
        "is_known", lit(True)
    )
    with_customer_df = policies_df.withColumn("customer_id", col("kept.customer_id"))
    joined_df = book.join_policies(
        with_customer_df, customer_ids_df, "customer_id", "left"
    )

    def build_outcome(
        outcome: Column, row_count: Column, premium: Column, unusable: Column
    ) -> Column:
        return struct(
            when(col("policy_id").isNull(), "QUARANTINED")
            .otherwise(outcome)
            .alias("fate"),
            row_count.alias("rows"),
            premium.alias("premium"),
            unusable.alias("unusable"),
        )

    latest_cents = to_cents(col("kept.premium_amount"))
    latest_premium = as_total(latest_cents)
    latest_unusable = latest_cents.isNull().cast("int")
    latest_outcome = when(col("is_known"), "LOADED").otherwise("NO_CUSTOMER")
    latest_totals = build_outcome(
        latest_outcome, lit(1), latest_premium, latest_unusable
    )
    superseded_totals = build_outcome(
        lit("SUPERSEDED"),
        col("rows") - 1,
        col("premium") - latest_premium,
        col("unusable") - latest_unusable,
    )
    totals_df = (
        joined_df.select(inline(array(latest_totals, superseded_totals)))
        .groupBy("fate")
        .agg(
            F.sum("rows").alias("row_count"),
            total("premium", CONTROL_TOTAL).alias("premium_total"),
            F.sum("unusable").alias("unusable_premiums"),
        )
    )
    outcomes_df = create_literal_df(
        spark, [(outcome,) for outcome in ROW_OUTCOMES], build_schema(fate=STRING)
    )
    return outcomes_df.join(totals_df, "fate", "left").fillna(0)


def orphan_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Return current policies excluded from the warehouse for a null or unknown customer."""
    book = open_book(spark, source)
    customer_ids_df = get_distinct_customer_ids(book.raw(CUSTOMERS))
    reason = when(col("customer_id").isNull(), "NULL_CUSTOMER").otherwise(
        "UNKNOWN_CUSTOMER"
    )
    return book.join_policies(
        book.policies, customer_ids_df, "customer_id", "anti"
    ).select(
        "policy_id",
        "customer_id",
        "policy_status",
        "premium_amount",
        reason.alias("reason"),
    )


def referential_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned rows for each foreign key between raw tables.

    Child rows are pre-aggregated by key value, so hot keys don't skew the join.
    """
    tables = open_book(spark, source).raw_tables()
    parents = list(dict.fromkeys(parent for _, _, parent in FOREIGN_KEYS))
    child_keys_df = union_all(
        tables[child].select(
            lit(fk_index).alias("link"),
            lit(parents.index(parent)).alias("parent"),
            col(column).alias("value"),
        )
        for fk_index, (child, column, parent) in enumerate(FOREIGN_KEYS)
    )
    parent_keys_df = union_all(
        tables[parent].select(
            lit(index).alias("parent"), col(get_key_column(parent)).alias("value")
        )
        for index, parent in enumerate(parents)
    )
    known_keys_df = parent_keys_df.distinct().withColumn("is_known", lit(True))
    is_null = col("value").isNull()
    is_orphan = ~is_null & col("is_known").isNull()
    metrics_df = (
        child_keys_df.groupBy("link", "parent", "value")
        .count()
        .join(known_keys_df, ["parent", "value"], "left")
        .groupBy("link")
        .agg(
            F.sum("count").alias("child_rows"),
            F.sum(when(is_null, col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    foreign_keys_df = create_literal_df(
        spark,
        [
            (fk_index, child, column)
            for fk_index, (child, column, _) in enumerate(FOREIGN_KEYS)
        ],
        build_schema(link=INT, child_table=STRING, child_column=STRING),
    )
    return foreign_keys_df.join(metrics_df, "link", "left").drop("link").fillna(0)
