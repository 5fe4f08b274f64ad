"""Cleansing stage: standardize column values without adding or dropping rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.entities import COVERAGES, CUSTOMERS, ENTITIES, POLICIES, Entity
from coverbook.session import run_concurrently
from coverbook.sources.folders import overwrite_folder
from coverbook.sources.raw import read_raw
from coverbook.sources.scratch import resolve_output_folder


def run_cleansing(
    spark: SparkSession,
    raw_base: str,
    cleansed_base: str,
    entities: Sequence[str] = ("policies", "customers"),
) -> None:
    """Check that all inputs are readable, then overwrite each ``<cleansed_base>/<entity>``."""
    entity_defs = [ENTITIES[name] for name in entities]
    writes = [
        partial(
            store_cleansed,
            read_raw(spark, raw_base, entity.raw_table),
            entity,
            cleansed_base,
        )
        for entity in entity_defs
    ]
    run_concurrently(spark, *writes)


def store_cleansed(raw: DataFrame, entity: Entity, cleansed_base: str) -> DataFrame:
    """Cleanse an entity's rows, overwrite its cleansed folder and return the written rows."""
    return overwrite_folder(entity.cleanse(raw), f"{cleansed_base}/{entity.name}")


def cleanse_policies(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Standardize policy statuses, parse dates, clear null placeholders and fill null premiums."""
    return _cleanse(spark, POLICIES, raw_base, out_base)


def cleanse_customers(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Capitalize customer names, standardize gender codes and lowercase emails."""
    return _cleanse(spark, CUSTOMERS, raw_base, out_base)


def cleanse_coverages(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Standardize the coverage catalog's product lines, which reports use to group policies."""
    return _cleanse(spark, COVERAGES, raw_base, out_base)


def _cleanse(
    spark: SparkSession, entity: Entity, raw_base: str, out_base: str | None
) -> DataFrame:
    raw = read_raw(spark, raw_base, entity.raw_table)
    return store_cleansed(raw, entity, resolve_output_folder(spark, out_base))
