"""Refinement stage: cleanse, validate and deduplicate the transaction tables in one job."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coverbook.operators.latest import VERSION_ORDER
from coverbook.plans.book import Book
from coverbook.plans.entities import ENDORSEMENTS, PAYMENTS, SCHEDULES, Entity
from coverbook.session import run_concurrently
from coverbook.sources.folders import replace_folder, overwrite_folder
from coverbook.sources.scratch import resolve_output_folder
from coverbook.stages.validate import quarantine_path

log = logging.getLogger(__name__)


def refine_entity(book: Book, entity: Entity, out_base: str) -> DataFrame:
    """Overwrite an entity's current and quarantine folders and return its current rows."""
    latest_valid = book.current(entity).drop(*VERSION_ORDER)
    rejected = entity.rejected(book.cleansed(entity))
    current, invalid_count, raw_count = run_concurrently(
        book.spark,
        lambda: overwrite_folder(latest_valid, f"{out_base}/{entity.name}"),
        lambda: replace_folder(rejected, quarantine_path(out_base, entity)),
        # Count from Parquet footers. Retries would inflate a count observed before the shuffle.
        book.raw(entity).count,
    )
    valid_count = raw_count - invalid_count
    log.info(
        "%s: %d valid rows, %d invalid rows", entity.name, valid_count, invalid_count
    )
    return current


def refine_payments(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Return one valid row per payment attempt, with its latest status and a decimal amount."""
    return refine_entity(
        Book(spark, raw_base), PAYMENTS, resolve_output_folder(spark, out_base)
    )


def refine_schedules(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Return one valid row per premium installment, with its latest due date and amount."""
    return refine_entity(
        Book(spark, raw_base), SCHEDULES, resolve_output_folder(spark, out_base)
    )


def refine_endorsements(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Return one valid row per endorsement, with its corrected premium adjustment."""
    return refine_entity(
        Book(spark, raw_base), ENDORSEMENTS, resolve_output_folder(spark, out_base)
    )
