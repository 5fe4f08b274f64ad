"""Read the raw tables under a base path in full, by extract date, or as a file stream."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverbook.schemas import INCREMENTAL_TABLES, RAW_SCHEMAS, RAW_TABLES
from coverbook.session import run_concurrently
from coverbook.sources.absent import fail_on_missing_columns, with_sentinel_defaults
from coverbook.sources.drops import discover_extracts, is_extracted_on
from coverbook.sources.files import Location
from coverbook.sources.folders import read_with_schema_check


def raw_path(spark: SparkSession, raw_base: str, table: str) -> str:
    """Resolve a raw table's path: ``<base>/<table>``, with or without a ``.parquet`` suffix."""
    for path in (f"{raw_base}/{table}", f"{raw_base}/{table}.parquet"):
        if Location(spark, path).exists():
            return path
    raise FileNotFoundError(f"raw table {table} is missing under {raw_base}")


class RawTable:
    """Reader for a raw table that validates every file it reads against the table's schema.

    Supports a flat folder, ``column=value`` partitions and ``yyyy/MM/dd`` extract folders.
    When each extract has its own folder, reads by date list and open only the matching folders.
    """

    def __init__(self, spark: SparkSession, raw_base: str, name: str):
        self.spark = spark
        self.path = raw_path(spark, raw_base, name)
        self.schema = RAW_SCHEMAS[name]
        self.is_dated = name in INCREMENTAL_TABLES
        self._drops = discover_extracts(spark, self.path, self.schema)
        self._opened: dict[tuple[date, ...], DataFrame] = {}

    def rows(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read rows extracted from ``first`` through ``last``, or all rows if not incremental."""
        if not (self.is_dated and (first or last)):
            return self._whole
        if self._drops:
            days = self._drops.days()
            df = self.rows_of(
                [day for day in days if (first or day) <= day <= (last or day)]
            )
        else:
            df = self._whole
        if first:
            df = df.where(col("extract_date") >= lit(first))
        return df.where(col("extract_date") <= lit(last)) if last else df

    def rows_of(self, days: Sequence[date]) -> DataFrame:
        """Read the extracts for the given dates, which must be listed by ``drop_sizes``."""
        if not self._drops:
            return self._whole.where(is_extracted_on(days))
        if tuple(days) not in self._opened:
            self._opened[tuple(days)] = self._drops.read(*days)
        return self._opened[tuple(days)]

    def drop_sizes(self, last: date) -> dict[date, int]:
        """Return the size of each extract through ``last``, for detecting newly added files.

        Sizes are in bytes when each extract has its own folder, and row counts otherwise.
        """
        if self._drops:
            return {
                day: self._drops.bytes_of(day)
                for day in self._drops.days()
                if day <= last
            }
        return dict(self.rows(last=last).groupBy("extract_date").count().collect())

    @cached_property
    def _whole(self) -> DataFrame:
        nested = bool(self._drops) and self._drops.NESTED
        return read_with_schema_check(self.spark, self.path, self.schema, nested)


def read_raw(spark: SparkSession, raw_base: str, table: str) -> DataFrame:
    """Read all rows of a raw table."""
    return RawTable(spark, raw_base, table).rows()


def read_raw_tables(
    spark: SparkSession, raw_base: str, tables: Sequence[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read raw tables into a dict keyed by name, validating all of them before returning."""
    readers = [partial(read_raw, spark, raw_base, table) for table in tables]
    return dict(zip(tables, run_concurrently(spark, *readers)))


def stream_raw(
    spark: SparkSession,
    raw_base: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in a raw table's folder or any of its subfolders.

    A file with a missing column fails its micro-batch.
    """
    reader = spark.readStream.schema(with_sentinel_defaults(RAW_SCHEMAS[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = raw_path(spark, raw_base, table)
    return fail_on_missing_columns(reader.parquet(path, recursiveFileLookup=True))
