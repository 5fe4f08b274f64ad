"""Deduplication stage: keep the most recently updated valid version of each record."""

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.book import Book
from coverbook.plans.entities import ENTITIES, POLICIES
from coverbook.sources.folders import (
    read_with_schema_check,
    replace_folder,
    overwrite_folder,
)
from coverbook.sources.scratch import resolve_output_folder


def run_deduplication(
    spark: SparkSession,
    validated_base: str,
    deduplicated_base: str,
    entity: str = "policies",
) -> DataFrame:
    """Deduplicate an entity's valid rows, overwrite its output folder and return the result."""
    entity_def = ENTITIES[entity]
    valid = read_with_schema_check(
        spark, f"{validated_base}/{entity}", entity_def.cleansed_schema(spark)
    )
    return overwrite_folder(entity_def.latest(valid), f"{deduplicated_base}/{entity}")


def deduplicate_policies(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Return the latest valid row for each policy by update timestamp, without merging versions.

    Ties are broken by the later extract date, then by the greater value in the first column that
    differs. If a policy's latest row was rejected, its latest valid row is used.
    """
    base = resolve_output_folder(spark, out_base)
    replace_folder(Book(spark, raw_base).valid(POLICIES), f"{base}/validated/policies")
    return run_deduplication(spark, f"{base}/validated", f"{base}/deduplicated")
