"""Entity resolution for duplicate customer records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from coverbook.functions.text import has_text
from coverbook.operators.graph import connected_components
from coverbook.operators.similarity import find_similar_pairs
from coverbook.operators.skew import skew_join
from coverbook.plans.book import Source, open_book
from coverbook.sources.catalog import Database, publish_table
from coverbook.sources.scratch import materialize

IDENTITY_COLUMNS = ("full_name", "date_of_birth", "postal_code")


def group_into_people(customers_df: DataFrame) -> DataFrame:
    """Map each customer to the lowest id in its connected component of shared match keys.

    Customers who share a match key are linked to the lowest id among them, not to each other, so
    the number of edges stays linear rather than quadratic even if millions share a key.
    """
    email_key = when(col("email").contains("@"), to_json(struct("email")))
    identity_key = when(_has_identity_values(), to_json(struct(*IDENTITY_COLUMNS)))
    match_keys = array(email_key, identity_key).alias("details")
    all_customers_df = materialize(customers_df.select("customer_id", match_keys))
    match_keys_df = all_customers_df.select(
        "customer_id", explode("details").alias("detail")
    ).dropna()
    shared_keys_df = (
        match_keys_df.groupBy("detail")
        .agg(F.min("customer_id").alias("lowest"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    matched_df = skew_join(
        match_keys_df, shared_keys_df, "detail", spread_by="customer_id"
    )
    edges_df = matched_df.select("customer_id", "lowest")

    components_df = materialize(
        connected_components(edges_df).toDF("customer_id", "component")
    )
    people_df = components_df.groupBy("component").agg(
        F.min("customer_id").alias("person_id"), count("*").alias("group_size")
    )
    resolved_df = skew_join(
        components_df, people_df, "component", spread_by="customer_id"
    )
    return all_customers_df.join(resolved_df, "customer_id", "left").select(
        "customer_id",
        coalesce("person_id", "customer_id").alias("person_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def resolve_customer_identities(
    spark: SparkSession, source: Source, marts: Database | None = None
) -> DataFrame:
    """Resolve each customer id to a person id for a single customer view.

    Two ids are linked by the same email, or by the same name, birth date and postal code.
    """
    identities_df = group_into_people(open_book(spark, source).customers)
    return publish_table(identities_df, "customer_identities", marts)


def similar_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer pairs with the same birth date and postal code, and names within two edits.

    These are likely duplicates caused by a misspelled name, and are listed for manual review.
    """
    customers_df = open_book(spark, source).customers.where(_has_identity_values())
    normalized_df = customers_df.withColumn("name", lower("full_name"))
    pairs_df = find_similar_pairs(
        normalized_df, "customer_id", "name", block=["date_of_birth", "postal_code"]
    )
    return pairs_df.toDF("customer_id_a", "customer_id_b", "name_distance")


def _has_identity_values() -> Column:
    return reduce(
        and_, [has_text(col(name).cast("string")) for name in IDENTITY_COLUMNS]
    )
