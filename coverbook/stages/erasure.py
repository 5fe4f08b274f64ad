"""Erasure stage: maintain a copy of the raw tables with former customers removed."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, count, lit

from coverbook.frames import union_all
from coverbook.operators.skew import skew_join
from coverbook.periods import ERASURE_CUTOFF
from coverbook.plans.book import Source, has_status, open_book
from coverbook.schemas import BIGINT, INCREMENTAL_TABLES, build_schema
from coverbook.session import run_concurrently
from coverbook.sources.files import Location
from coverbook.sources.folders import read_folder, overwrite_folder
from coverbook.sources.scratch import materialize, resolve_output_folder

ENDED_STATUSES = ("EXPIRED", "LAPSED", "CANCELLED")


def erase_former_customers(
    spark: SparkSession,
    source: Source,
    out_base: str | None = None,
    cutoff: date = ERASURE_CUTOFF,
) -> DataFrame:
    """Overwrite a copy of the raw tables, excluding former customers.

    A former customer is one whose policies all ended before ``cutoff``. All rows for these
    customers and their policies are removed, valid or not. Their IDs are recorded permanently
    under ``_erased``, so rows that the source resends never reach the copy. The source is not
    modified, and an interrupted run is safe to retry.

    Returns the erased and kept row counts per table and extract date.
    """
    book = open_book(spark, source)
    base = resolve_output_folder(spark, out_base)
    if Location(spark, base).qualified() == Location(spark, book.raw_base).qualified():
        raise ValueError("the erased copy needs a folder of its own")
    has_ended = coalesce(
        has_status(*ENDED_STATUSES) & (col("end_date") < cutoff), lit(False)
    )
    policies = book.policies.select(
        "policy_id", "customer_id", has_ended.alias("ended")
    )
    policies = materialize(policies)
    customers = (
        policies.dropna().groupBy("customer_id").agg(bool_and("ended").alias("ended"))
    )
    former_customers = materialize(customers.where("ended").select("customer_id"))
    policies_to_erase = skew_join(
        policies, former_customers, "customer_id", "semi", spread_by="policy_id"
    )
    erasure_lists = [
        _append_to_erasure_list(ids, base)
        for ids in (former_customers, policies_to_erase.select("policy_id"))
    ]

    def erase_from_table(table_name: str, df: DataFrame) -> DataFrame:
        retained = df
        for ids in erasure_lists:
            if (key := ids.columns[0]) in df.columns:
                retained = skew_join(
                    retained, ids, key, "anti", spread_by="update_timestamp", weigh=df
                )
        written = overwrite_folder(retained.select(*df.columns), f"{base}/{table_name}")
        count_inputs = [
            df.selectExpr("extract_date", "1 AS before"),
            written.select("extract_date"),
        ]
        before_count = count("before")
        after_count = count("*") - before_count
        by_extract_date = union_all(count_inputs).groupBy(
            lit(table_name).alias("table_name"), "extract_date"
        )
        return by_extract_date.agg(
            (before_count - after_count).alias("erased_rows"),
            after_count.alias("kept_rows"),
        )

    tables = book.raw_tables(INCREMENTAL_TABLES).items()
    return union_all(
        run_concurrently(
            spark, *[partial(erase_from_table, *table) for table in tables]
        )
    )


def _append_to_erasure_list(ids: DataFrame, base: str) -> DataFrame:
    """Append new IDs to the stored erasure list for their key column and return the full list."""
    spark, (key,) = ids.sparkSession, ids.columns
    folder = Location(spark, f"{base}/_erased/{key}")
    schema = build_schema(**{key: BIGINT})
    folder.make_folder()
    new_ids = ids.join(read_folder(spark, folder.path, schema), key, "anti")
    new_ids.write.parquet(folder.path, mode="append")
    return read_folder(spark, folder.path, schema)
