"""Repair stage: fix quarantined policy rows and merge the valid results into the current table."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, struct, when

from coverbook.frames import union_all
from coverbook.operators.bloom import prefilter_by_keys
from coverbook.operators.latest import get_latest_by_key
from coverbook.operators.ordered import OrderedGroups, last_non_null
from coverbook.operators.rules import ERRORS_COL, is_valid, add_errors_field
from coverbook.operators.skew import find_hot_keys
from coverbook.plans.book import Book
from coverbook.plans.entities import POLICIES
from coverbook.session import run_concurrently
from coverbook.sources.files import Location
from coverbook.sources.folders import (
    read_with_schema_check,
    replace_folder,
    overwrite_folder,
)
from coverbook.sources.scratch import materialize, resolve_output_folder
from coverbook.stages.deduplicate import run_deduplication
from coverbook.stages.validate import quarantine_path, validate_and_write

log = logging.getLogger(__name__)


def _negate_premium(rows: DataFrame, is_broken: Column, valid: DataFrame) -> DataFrame:
    premium = col("premium_amount")
    return rows.withColumn(
        "premium_amount", when(is_broken, -premium).otherwise(premium)
    )


def _swap_dates(rows: DataFrame, is_broken: Column, valid: DataFrame) -> DataFrame:
    effective_date = col("effective_date")
    end_date = col("end_date")
    return rows.withColumns(
        {
            "effective_date": when(is_broken, end_date).otherwise(effective_date),
            "end_date": when(is_broken, effective_date).otherwise(end_date),
        }
    )


def _forward_fill_status(
    rows: DataFrame, is_broken: Column, valid: DataFrame
) -> DataFrame:
    """Forward-fill a null status from the policy's latest valid row at or before its timestamp.

    The as-of lookup scans a single sorted timeline of valid and quarantined rows.
    """
    missing_status = rows.where(is_broken)
    version_keys = ["policy_id", "update_timestamp"]
    valid_versions = get_latest_by_key(
        prefilter_by_keys(valid, missing_status, ["policy_id"]),
        version_keys,
        ["extract_date"],
    )
    status_history = valid_versions.select(
        *version_keys, "policy_status", lit(False).alias("asks")
    )
    timeline = materialize(
        union_all([missing_status.withColumn("asks", lit(True)), status_history])
    )
    hot_keys = find_hot_keys(timeline, "policy_id")
    ordered = OrderedGroups.of(timeline, hot_keys, ["update_timestamp", "asks"])
    filled = ordered.scan(policy_status=last_non_null(col("policy_status"))).rows()
    return filled.where("asks").drop("asks").unionByName(rows.where(~is_broken))


# Repair functions keyed by rule name. Each takes the quarantined rows, a predicate for those that
# failed the rule, and the valid rows. Rows without a policy ID can't be repaired.
REPAIRS: dict[str, Callable[[DataFrame, Column, DataFrame], DataFrame]] = {
    "NegativePremium": _negate_premium,
    "InvalidDateSequence": _swap_dates,
    "NullPolicyStatus": _forward_fill_status,
}


def run_replay(
    spark: SparkSession,
    validated_base: str,
    deduplicated_base: str,
    out_base: str,
    repairs: Sequence[str] = tuple(REPAIRS),
) -> DataFrame:
    """Apply approved repairs to the quarantined rows and return the updated current policies.

    Writes the updated ``policies``, the remaining quarantine and ``policies_released`` under
    ``out_base``. Each released row includes its original values in ``before`` and the rules it
    failed. A released row only replaces an older version, and is then flagged as ``repaired``.
    The inputs are not modified, so a replay is safe to rerun at any time.
    """
    input_paths = [
        Location(spark, base).qualified()
        for base in (validated_base, deduplicated_base)
    ]
    if Location(spark, out_base).qualified() in input_paths:
        raise ValueError("a replay needs an output folder of its own")
    schema = POLICIES.cleansed_schema(spark)
    valid = read_with_schema_check(spark, f"{validated_base}/policies", schema)
    current = read_with_schema_check(spark, f"{deduplicated_base}/policies", schema)
    quarantined = read_with_schema_check(
        spark, quarantine_path(validated_base, POLICIES), add_errors_field(schema)
    )

    quarantined = quarantined.withColumn("before", struct(*schema.names))
    for rule in dict.fromkeys(repairs):
        quarantined = REPAIRS[rule](
            quarantined, array_contains(ERRORS_COL, rule), valid
        )
    quarantined = materialize(quarantined)
    passes_rules = is_valid(POLICIES.rules)
    released = quarantined.where(passes_rules)
    remaining = quarantined.where(~passes_rules).select("before.*", ERRORS_COL)
    counts = run_concurrently(
        spark,
        partial(replace_folder, released, f"{out_base}/policies_released"),
        partial(replace_folder, remaining, quarantine_path(out_base, POLICIES)),
    )
    log.info("%d rows released, %d remain in quarantine", *counts)

    # was_valid is the final tiebreaker, so an existing valid row outranks an equal released row.
    candidates = [
        current.withColumn("was_valid", lit(True)),
        released.select(*schema.names, lit(False).alias("was_valid")),
    ]
    latest = POLICIES.latest(union_all(candidates))
    updated = latest.select(*schema.names, (~col("was_valid")).alias("repaired"))
    return overwrite_folder(updated, f"{out_base}/policies")


def replay_quarantine(
    spark: SparkSession,
    raw_base: str,
    out_base: str | None = None,
    repairs: Sequence[str] = tuple(REPAIRS),
) -> DataFrame:
    """Validate and deduplicate the raw policies, then replay the quarantined rows."""
    base = resolve_output_folder(spark, out_base)
    validated_base = f"{base}/validated"
    deduplicated_base = f"{base}/deduplicated"
    validate_and_write(
        Book(spark, raw_base).cleansed(POLICIES), POLICIES, validated_base
    )
    run_deduplication(spark, validated_base, deduplicated_base)
    return run_replay(
        spark, validated_base, deduplicated_base, f"{base}/replayed", repairs
    )
