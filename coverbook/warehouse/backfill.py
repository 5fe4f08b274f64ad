"""Multi-day warehouse operations: backfill, restatement and partition registration."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverbook.periods import LAG_DAYS, REPORT_DAY, days_through, get_extract_cutoff
from coverbook.plans.book import Book
from coverbook.plans.entities import CUSTOMERS, POLICIES
from coverbook.plans.star import (
    build_customer_dimension_for_write,
    build_status_summary,
)
from coverbook.session import run_concurrently
from coverbook.sources.folders import read_partitions
from coverbook.sources.scratch import materialize
from coverbook.warehouse.checks import known_partitions, latest_day_sizes
from coverbook.warehouse.journal import DAY_LOADED, Journal, exclusive_run
from coverbook.warehouse.tables import POLICY_FACT, Warehouse

log = logging.getLogger(__name__)

FIRST_CATCH_UP_DAY = REPORT_DAY - timedelta(days=11)
RECENT_DAYS = tuple(days_through(REPORT_DAY - timedelta(days=2), REPORT_DAY))

# Maximum days loaded per pass over the raw data. Limits the work lost if a run is interrupted.
DAYS_PER_PASS = 31


@dataclass(frozen=True)
class BackfillResult:
    """The days a backfill loaded, and those it skipped because the policy extract was missing."""

    loaded: list[date]
    skipped: list[date]


def get_ready_days(
    book: Book, run_days: Sequence[date], lag_days: int = LAG_DAYS
) -> list[date]:
    """Return the run days whose policy extract has arrived."""
    cutoffs = [get_extract_cutoff(day, lag_days) for day in run_days]
    if not cutoffs:
        return []
    extracts_df = book.drops(POLICIES, min(cutoffs), max(cutoffs)).select(
        "extract_date"
    )
    extract_dates = {row.extract_date for row in extracts_df.distinct().collect()}
    return [day for day, cutoff in zip(run_days, cutoffs) if cutoff in extract_dates]


def load_missing_days(
    book: Book,
    warehouse: Warehouse,
    run_days: Sequence[date],
    lag_days: int = LAG_DAYS,
    days_per_pass: int = DAYS_PER_PASS,
) -> list[date]:
    """Load the run days not marked as loaded in the journal, and return those days."""
    with exclusive_run(warehouse):
        journals = {day: Journal(warehouse, day) for day in run_days}
        missing = [
            day
            for day, journal in journals.items()
            if not journal.has_finished(DAY_LOADED)
        ]
        for start in range(0, len(missing), days_per_pass):
            days = missing[start : start + days_per_pass]
            attempts = {
                day: journals[day].begin_attempt(get_extract_cutoff(day, lag_days))
                for day in days
            }
            _load_days(
                book.as_known_on(get_extract_cutoff(max(days), lag_days)),
                warehouse,
                days,
                lag_days,
            )
            for day in days:
                journals[day].record_finished(DAY_LOADED, attempts[day])
    return missing


def backfill_days(
    book: Book,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    lag_days: int = LAG_DAYS,
    days_per_pass: int = DAYS_PER_PASS,
) -> BackfillResult:
    """Backfill the missing days in a date range, skipping those without a policy extract."""
    run_days = days_through(first_day, last_day)
    ready = get_ready_days(book, run_days, lag_days)
    skipped = [day for day in run_days if day not in ready]
    if skipped:
        log.warning(
            "skipped for want of a policy drop: %s", ", ".join(map(str, skipped))
        )
    return BackfillResult(
        load_missing_days(book, warehouse, ready, lag_days, days_per_pass), skipped
    )


def restate_day(book: Book, warehouse: Warehouse, run_day: date) -> None:
    """Overwrite one day's fact and mart partitions from ``book``. Safe to rerun after a failure."""
    with exclusive_run(warehouse):
        _update_dimension(book, warehouse)
        warehouse.load_fact(book.fact, run_day)
        warehouse.load_mart([run_day])


def write_day_partitions(
    book: Book, warehouse: Warehouse, run_days: Sequence[date], lag_days: int = LAG_DAYS
) -> list[date]:
    """Write fact and mart partitions, bypassing the catalog, and return the non-empty days."""
    _write_fact_days(book, warehouse, run_days, lag_days)
    fact_df = read_partitions(
        book.spark, warehouse.fact.path, POLICY_FACT.schema, "processing_date", run_days
    )
    row_counts = warehouse.mart.write_partitions(
        build_status_summary(fact_df), run_days
    )
    return [day for day, row_count in row_counts.items() if row_count]


def register_day_partitions(
    warehouse: Warehouse, days: Sequence[date] | None = None
) -> None:
    """Register existing fact and mart partitions in the catalog without rewriting data.

    With explicit ``days``, the cost is independent of the length of the table's history.
    Otherwise, all partitions are discovered by listing directories.
    """
    for table in (warehouse.fact, warehouse.mart):
        table.create()
        if days is None:
            table.discover_partitions()
        else:
            table.add_partitions(days)


def catch_up_runs(
    spark: SparkSession,
    raw_base: str,
    warehouse: Warehouse | None = None,
    first_day: date = FIRST_CATCH_UP_DAY,
    last_day: date = REPORT_DAY,
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Backfill missed run days, each as of its extract cutoff, and return the full mart."""
    warehouse = warehouse or Warehouse(spark)
    backfill_days(Book(spark, raw_base), warehouse, first_day, last_day, lag_days)
    return warehouse.mart.read()


def fact_rows_per_day(
    spark: SparkSession,
    raw_base: str,
    warehouse: Warehouse | None = None,
    first_day: date = FIRST_CATCH_UP_DAY,
    last_day: date = REPORT_DAY,
) -> DataFrame:
    """Backfill, then return fact row counts for the latest ten days as a sanity check."""
    warehouse = warehouse or Warehouse(spark)
    backfill_days(Book(spark, raw_base), warehouse, first_day, last_day)
    return latest_day_sizes(warehouse)


def rerun_one_day(
    spark: SparkSession,
    raw_base: str,
    warehouse: Warehouse | None = None,
    run_day: date = RECENT_DAYS[1],
    required_days: Sequence[date] = RECENT_DAYS,
) -> DataFrame:
    """Restate ``run_day`` with late-arriving rows through that day, and return the full mart.

    Any ``required_days`` missing from the warehouse are loaded first, using the default lag.
    """
    book = Book(spark, raw_base)
    warehouse = warehouse or Warehouse(spark)
    load_missing_days(book, warehouse, required_days)
    restate_day(book.as_known_on(run_day), warehouse, run_day)
    return warehouse.mart.read()


def register_partitions(
    spark: SparkSession,
    raw_base: str,
    warehouse: Warehouse | None = None,
    past_days: Sequence[date] = RECENT_DAYS[:-1],
    run_day: date = REPORT_DAY,
) -> DataFrame:
    """Write daily partitions, register them, and return the catalog's partition list.

    ``past_days`` are registered in bulk by partition discovery; ``run_day`` is added explicitly.
    """
    book = Book(spark, raw_base)
    warehouse = warehouse or Warehouse(spark)
    write_day_partitions(book, warehouse, past_days)
    register_day_partitions(warehouse)
    register_day_partitions(warehouse, write_day_partitions(book, warehouse, [run_day]))
    return known_partitions(warehouse)


def _load_days(
    book: Book, warehouse: Warehouse, days: Sequence[date], lag_days: int
) -> None:
    """Load ``days``, registering fact partitions only after the dimension has their customers."""
    warehouse.fact.create()
    _, row_counts = run_concurrently(
        book.spark,
        lambda: _update_dimension(book, warehouse),
        lambda: _write_fact_days(book, warehouse, days, lag_days),
    )
    warehouse.fact.register_partitions(row_counts)
    warehouse.load_mart(days)


def _update_dimension(book: Book, warehouse: Warehouse) -> None:
    customers_df = build_customer_dimension_for_write(book.cleansed(CUSTOMERS))
    warehouse.advance_dimension(customers_df, book.last_drop(CUSTOMERS))


def _write_fact_days(
    book: Book, warehouse: Warehouse, run_days: Sequence[date], lag_days: int
) -> dict[date, int]:
    """Write each run day's fact partition as of its extract cutoff, and return the row counts.

    Each policy version is computed and materialized once, and each partition selects the versions
    valid on its day, so the work per task doesn't grow with the number of days.
    """
    days = sorted(run_days)
    cutoffs = [get_extract_cutoff(day, lag_days) for day in days]
    spans_df = materialize(book.as_known_on(cutoffs[-1]).fact_spans(cutoffs))

    def build_snapshot(day: date) -> DataFrame:
        in_span = lit(days.index(day)).between(col("since"), col("until"))
        return (
            spans_df.where(in_span)
            .drop("since", "until")
            .withColumn("processing_date", lit(day))
        )

    return warehouse.fact.write_each_partition(build_snapshot, days)
