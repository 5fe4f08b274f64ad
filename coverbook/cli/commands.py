"""CLI commands. Each takes a SparkSession and plain values; any returned DataFrame is printed."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from coverbook.ingest import full
from coverbook.ingest.incremental import IncrementalImport
from coverbook.ingest.readiness import check_input_readiness
from coverbook.operators import views
from coverbook.periods import LAG_DAYS, utc_today
from coverbook.plans.book import Book
from coverbook.plans.entities import ENTITIES
from coverbook.schemas import RAW_SCHEMAS
from coverbook.sources.catalog import Database, publish_table
from coverbook.sources.drops import DropFolders
from coverbook.sources.jdbc import JdbcSource
from coverbook.stages.cleanse import run_cleansing
from coverbook.stages.deduplicate import run_deduplication
from coverbook.stages.enrich import run_enrichment
from coverbook.stages.erasure import erase_former_customers
from coverbook.stages.refine import refine_entity
from coverbook.stages.repair import REPAIRS, run_replay
from coverbook.stages.validate import run_validation
from coverbook.streaming.base import StreamingJob, TableJob
from coverbook.warehouse import backfill, checks, daily
from coverbook.warehouse.archive import RETENTION_DAYS, FactArchive
from coverbook.warehouse.audit import audit
from coverbook.warehouse.from_source import run_from_source
from coverbook.warehouse.history import compare_facts
from coverbook.warehouse.retention import list_superseded_folders
from coverbook.warehouse.tables import Warehouse

RAW_DATABASE = "policy_raw"
WAREHOUSE_DATABASE = "policy_warehouse"
MART_DATABASE = "policy_marts"


def import_tables(
    spark: SparkSession, origin: JdbcSource, raw_base: str, database: str = RAW_DATABASE
) -> DataFrame:
    """Import all six source tables in parallel, overwriting the raw tables."""
    landing_db = Database(spark, raw_base, database)
    return full.import_tables(origin, landing_db)


def import_residues(
    spark: SparkSession,
    origin: JdbcSource,
    raw_base: str,
    database: str = RAW_DATABASE,
    slices: int = 16,
    only_slices: Sequence[int] | None = None,
) -> DataFrame:
    """Import policies partitioned by id modulo the slice count, plus a slice for null ids."""
    landing_db = Database(spark, raw_base, database)
    return full.import_by_residue(origin, landing_db, slices, only_slices).orderBy(
        "slice_no"
    )


def import_query(
    spark: SparkSession,
    origin: JdbcSource,
    raw_base: str,
    name: str,
    query: str,
    split_column: str,
    database: str = RAW_DATABASE,
    slices: int = 16,
) -> None:
    """Import the result of a source query as a raw table."""
    landing_db = Database(spark, raw_base, database)
    full.import_query(origin, landing_db, name, query, split_column, slices)


def import_changes(
    spark: SparkSession,
    origin: JdbcSource,
    raw_base: str,
    database: str = RAW_DATABASE,
    table: str = "policies_raw",
) -> None:
    """Incrementally load a raw table with source rows that are new since the last import."""
    landing_db = Database(spark, raw_base, database)
    IncrementalImport(landing_db, table).run(origin)


def readiness(
    spark: SparkSession,
    raw_base: str,
    table: str = "policies_raw",
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Show whether the yyyy/MM/dd extract folder exists for each run date, newest first."""
    extracts = DropFolders(spark, f"{raw_base}/{table}", RAW_SCHEMAS[table])
    return check_input_readiness(extracts, lag_days).orderBy(desc("run_date"))


def cleanse(
    spark: SparkSession,
    raw_base: str,
    cleansed_base: str,
    entities: Sequence[str] = ("policies", "customers"),
) -> None:
    """Normalize raw values."""
    run_cleansing(spark, raw_base, cleansed_base, entities)


def validate(
    spark: SparkSession,
    cleansed_base: str,
    validated_base: str,
    entity: str = "policies",
) -> None:
    """Split cleansed data into valid and quarantined rows."""
    run_validation(spark, cleansed_base, validated_base, entity)


def deduplicate(
    spark: SparkSession,
    validated_base: str,
    deduplicated_base: str,
    entity: str = "policies",
) -> None:
    """Keep the latest valid version of each record."""
    run_deduplication(spark, validated_base, deduplicated_base, entity)


def enrich(
    spark: SparkSession,
    policies_path: str,
    customers_path: str,
    out_base: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Join policies to customers and build the daily summary by status."""
    return run_enrichment(
        spark, policies_path, customers_path, out_base, run_time
    ).summary


def refine(spark: SparkSession, entity: str, raw_base: str, out_base: str) -> None:
    """Cleanse, validate and deduplicate one entity in a single job."""
    refine_entity(Book(spark, raw_base), ENTITIES[entity], out_base)


def replay(
    spark: SparkSession,
    validated_base: str,
    deduplicated_base: str,
    out_base: str,
    repairs: Sequence[str] = tuple(REPAIRS),
) -> None:
    """Repair quarantined policy rows and merge those that pass validation into current policies."""
    run_replay(spark, validated_base, deduplicated_base, out_base, repairs)


def erase(
    spark: SparkSession, ended_before: date, raw_base: str, out_base: str
) -> DataFrame:
    """Overwrite a copy of the raw tables, excluding former customers, and report the erasure."""
    report_df = erase_former_customers(spark, raw_base, out_base, ended_before)
    return report_df.orderBy("table_name", "extract_date")


def daily_run(
    spark: SparkSession,
    run_day: date,
    raw_base: str,
    warehouse_base: str,
    lag_days: int = LAG_DAYS,
    work_base: str | None = None,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Run the daily warehouse load from the extracts that are due, or resume a failed run."""
    warehouse = Warehouse(spark, warehouse_base, database)
    return daily.daily_run(spark, raw_base, warehouse, run_day, lag_days, work_base)


def import_and_run(
    spark: SparkSession,
    run_day: date,
    origin: JdbcSource,
    raw_base: str,
    warehouse_base: str,
    lag_days: int = LAG_DAYS,
    work_base: str | None = None,
    raw_database: str = RAW_DATABASE,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Import all source tables and run the daily load as a single restartable job."""
    landing_db = Database(spark, raw_base, raw_database)
    warehouse = Warehouse(spark, warehouse_base, database)
    return run_from_source(origin, landing_db, warehouse, run_day, lag_days, work_base)


def full_load(
    spark: SparkSession,
    run_day: date,
    raw_base: str,
    warehouse_base: str,
    work_base: str | None = None,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Load one run date into the warehouse from a full import, or resume a failed load."""
    warehouse = Warehouse(spark, warehouse_base, database)
    return daily.complete_load(spark, raw_base, warehouse, run_day, work_base)


def catch_up(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    raw_base: str,
    warehouse_base: str,
    lag_days: int = LAG_DAYS,
    days_per_pass: int = backfill.DAYS_PER_PASS,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Backfill missing dates in a range, using the extracts due as of each date."""
    book = Book(spark, raw_base)
    warehouse = Warehouse(spark, warehouse_base, database)
    backfill.backfill_days(
        book, warehouse, first_day, last_day, lag_days, days_per_pass
    )
    return checks.latest_day_sizes(warehouse)


def restate(
    spark: SparkSession,
    run_day: date,
    raw_base: str,
    warehouse_base: str,
    through: date | None = None,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Reload one run date, including late-arriving rows extracted up to that date by default."""
    warehouse = Warehouse(spark, warehouse_base, database)
    backfill.restate_day(Book(spark, raw_base, through or run_day), warehouse, run_day)
    return warehouse.mart_on(run_day)


def register(
    spark: SparkSession,
    warehouse_base: str,
    run_days: Sequence[date] | None = None,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Register the warehouse's daily partitions in the catalog and list all known partitions."""
    warehouse = Warehouse(spark, warehouse_base, database)
    backfill.register_day_partitions(warehouse, run_days)
    return checks.known_partitions(warehouse).orderBy("table_name", "partition_name")


def restore_views(
    spark: SparkSession, out_base: str, database: str = MART_DATABASE
) -> None:
    """Register catalog views for merged or streamed tables without running their jobs."""
    print(*views.restore_views(Database(spark, out_base, database)), sep="\n")


def check(
    spark: SparkSession,
    day: date | None,
    warehouse_base: str,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Show a daily summary (default: today); fail if it doesn't reconcile with the fact table."""
    warehouse = Warehouse(spark, warehouse_base, database)
    day = day or utc_today()
    checks.require_equal_totals(warehouse, day)
    return warehouse.mart_on(day)


def audit_days(
    spark: SparkSession,
    first_day: date,
    day: date | None,
    warehouse_base: str,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Show load status and cross-table consistency for each date, through today by default."""
    return audit(Warehouse(spark, warehouse_base, database), first_day, day).orderBy(
        "audit_date"
    )


def archive(
    spark: SparkSession,
    warehouse_base: str,
    kept_days: int = RETENTION_DAYS,
    database: str = WAREHOUSE_DATABASE,
) -> None:
    """Archive all but the most recent daily partitions of the fact table."""
    print(
        *FactArchive(Warehouse(spark, warehouse_base, database)).retire(kept_days),
        sep="\n",
    )


def unarchive(
    spark: SparkSession,
    run_day: date,
    warehouse_base: str,
    database: str = WAREHOUSE_DATABASE,
) -> None:
    """Restore an archived daily partition to the fact table."""
    FactArchive(Warehouse(spark, warehouse_base, database)).restore(run_day)


def superseded(
    spark: SparkSession, out_base: str, work_base: str | None = None
) -> None:
    """List folders under a base path that are no longer needed by any table or run."""
    print(*list_superseded_folders(spark, out_base, work_base), sep="\n")


def compare(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    warehouse_base: str,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Publish the policy changes between two loaded dates and count them by change type."""
    warehouse = Warehouse(spark, warehouse_base, database)
    changes_df = compare_facts(
        warehouse.fact_on(first_day), warehouse.fact_on(last_day)
    )
    return (
        publish_table(changes_df, "fact_changes", warehouse)
        .groupBy("change_type")
        .count()
    )


def run_stream(
    job: type[StreamingJob],
    spark: SparkSession,
    every: str | None = None,
    database: str = MART_DATABASE,
    **options: Any,
) -> None:
    """Run a streaming job on the available files, or indefinitely if ``every`` is set."""
    stream = job(spark, **options)
    if isinstance(stream, TableJob):
        stream.published_in(Database(spark, stream.out_base, database))
    stream.start(every).awaitTermination()


def write_report(
    report: Callable[..., DataFrame],
    spark: SparkSession,
    raw_base: str,
    out_base: str,
    through: date | None = None,
    trusted_base: str | None = None,
    database: str = MART_DATABASE,
    **options: Any,
) -> None:
    """Run a report and publish the result, unless the report writes its own output."""
    book = Book(spark, raw_base, through, trusted_base)
    marts = Database(spark, out_base, database)
    parameters = inspect.signature(report).parameters
    outputs = {"marts": marts, "out_base": out_base}
    output_kwargs = {
        name: target for name, target in outputs.items() if name in parameters
    }
    result_df = report(spark, book, **output_kwargs, **options)
    if not output_kwargs:
        publish_table(result_df, report.__name__, marts)
