"""Validation stage: pass valid rows downstream and quarantine the rest with their failed rules."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coverbook.operators.rules import (
    ERRORS_COL,
    ValidationRule,
    get_rejected_rows,
    get_valid_rows,
)
from coverbook.plans.book import Book, Source, open_book
from coverbook.plans.entities import CUSTOMERS, ENTITIES, POLICIES, Entity
from coverbook.session import run_concurrently
from coverbook.sources.folders import (
    read_with_schema_check,
    read_folder,
    replace_folder,
)
from coverbook.sources.scratch import resolve_output_folder
from coverbook.stages.cleanse import cleanse_policies

log = logging.getLogger(__name__)

# Cleansing converts a missing premium to 0 and an unparseable date to null, and the standard
# rules accept both. The two extra rules check the original values in the ``raw`` struct.
STRICT_POLICY_RULES = (
    *POLICIES.rules,
    ValidationRule(
        "MissingPremium", "raw.premium_amount IS NULL OR isnan(raw.premium_amount)"
    ),
    ValidationRule(
        "UnparseableDate",
        "(raw.effective_date IS NOT NULL AND effective_date IS NULL)"
        " OR (raw.end_date IS NOT NULL AND end_date IS NULL)",
    ),
)


@dataclass(frozen=True)
class ValidationResult:
    """Valid and rejected rows, read back from their output folders, with their row counts."""

    valid: DataFrame
    rejected: DataFrame
    valid_count: int
    invalid_count: int


def quarantine_path(base: str, entity: Entity) -> str:
    """Return the path of the quarantine folder for an entity's rejected rows."""
    return f"{base}/{entity.name}_quarantined"


def write_valid_and_rejected(
    valid: DataFrame, rejected: DataFrame, valid_path: str, rejected_path: str
) -> ValidationResult:
    """Overwrite the valid and quarantine folders and report the row counts from the writes.

    The quarantine is overwritten even if no rows were rejected, so no stale rejects remain.
    """
    spark = valid.sparkSession
    valid_count, invalid_count = run_concurrently(
        spark,
        lambda: replace_folder(valid, valid_path),
        lambda: replace_folder(rejected, rejected_path),
    )
    log.info(
        "%s: %d valid rows, %d invalid rows", valid_path, valid_count, invalid_count
    )
    return ValidationResult(
        read_folder(spark, valid_path, valid.schema),
        read_folder(spark, rejected_path, rejected.schema),
        valid_count,
        invalid_count,
    )


def validate_and_write(
    cleansed: DataFrame, entity: Entity, validated_base: str
) -> ValidationResult:
    """Validate cleansed rows and write them to ``<entity>`` or ``<entity>_quarantined``."""
    return write_valid_and_rejected(
        entity.valid(cleansed),
        entity.rejected(cleansed),
        f"{validated_base}/{entity.name}",
        quarantine_path(validated_base, entity),
    )


def run_validation(
    spark: SparkSession,
    cleansed_base: str,
    validated_base: str,
    entity: str = "policies",
) -> ValidationResult:
    """Validate the rows in an entity's cleansed folder."""
    entity_def = ENTITIES[entity]
    cleansed = read_with_schema_check(
        spark, f"{cleansed_base}/{entity}", entity_def.cleansed_schema(spark)
    )
    return validate_and_write(cleansed, entity_def, validated_base)


def validate_policies(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Return all cleansed policy versions that pass the four business rules."""
    base = resolve_output_folder(spark, out_base)
    cleanse_policies(spark, raw_base, f"{base}/cleansed")
    return run_validation(spark, f"{base}/cleansed", f"{base}/validated").valid


def quarantine_policies(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Quarantine and return invalid policy rows with all their failed rules, for manual repair."""
    cleansed = Book(spark, raw_base).cleansed(POLICIES)
    return validate_and_write(
        cleansed, POLICIES, resolve_output_folder(spark, out_base)
    ).rejected


def quarantine_customers(
    spark: SparkSession, raw_base: str, out_base: str | None = None
) -> DataFrame:
    """Quarantine and return customer rows with no ID or name, or an invalid email or birth date.

    The output lists rows that need repair. The customer dimension still includes these customers,
    since excluding them would drop their policies.
    """
    cleansed = Book(spark, raw_base).cleansed(CUSTOMERS)
    return validate_and_write(
        cleansed, CUSTOMERS, resolve_output_folder(spark, out_base)
    ).rejected


def quarantine_policies_strict(
    spark: SparkSession,
    source: Source,
    out_base: str | None = None,
    rules: Sequence[ValidationRule] = STRICT_POLICY_RULES,
) -> DataFrame:
    """Validate policies on both cleansed and raw values and return the rejected rows.

    Valid rows are written with cleansed values. Rejected rows keep their raw values so that the
    source data can be corrected.
    """
    base = resolve_output_folder(spark, out_base)
    cleansed_with_raw = POLICIES.cleanse_keeping_raw(
        open_book(spark, source).raw(POLICIES)
    )
    return write_valid_and_rejected(
        get_valid_rows(cleansed_with_raw, rules).drop("raw"),
        get_rejected_rows(cleansed_with_raw, rules).select("raw.*", ERRORS_COL),
        f"{base}/{POLICIES.name}",
        quarantine_path(base, POLICIES),
    ).rejected
