"""External Parquet tables in the session catalog (Hive metastore or Spark's in-memory catalog)."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from coverbook.schemas import require_exact_schema, build_schema
from coverbook.session import run_concurrently
from coverbook.sources.files import Location
from coverbook.sources.folders import (
    overwrite_partitions,
    read_partitions,
    replace_folder,
    replace_partitions,
)
from coverbook.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

# Database subfolder where the previous data of overwritten tables is archived.
SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class TableDefinition:
    """A table's name, comment and schema. Any partition column must be last in the schema."""

    name: str
    comment: str
    schema: StructType
    partition_column: str | None = None


def build_commented_schema(*columns: tuple[str, DataType, str]) -> StructType:
    """Build a schema from (name, type, comment) tuples."""
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


def has_persistent_catalog(spark: SparkSession) -> bool:
    """Return whether the session catalog persists after the application exits."""
    has_custom_catalog = (
        spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") != "builtin"
    )
    return (
        has_custom_catalog
        or spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )


class Database:
    """A catalog database and the base path where its tables are stored.

    The base path defaults to a new folder in the checkpoint directory. The default name is
    derived from the path, so that trial runs never share tables.
    """

    def __init__(
        self, spark: SparkSession, base_path: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.base = Location(spark, resolve_output_folder(spark, base_path)).qualified()
        self._is_trial = not (base_path or name)
        self.name = (
            name or f"trial_{hashlib.sha256(self.base.encode()).hexdigest()[:16]}"
        )

    def create(self) -> None:
        """Create the database if it doesn't exist, and verify that the catalog lists it."""
        name = _quote_identifier(self.name)
        location = _quote_literal(self.base)
        if self.spark.catalog.databaseExists(name):
            return
        if not (self._is_trial or has_persistent_catalog(self.spark)):
            log.warning(
                "the catalog ends with this application, and %s with it; the files stay. "
                "Set spark.sql.catalogImplementation=hive for analysts to find the tables",
                self.name,
            )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")
        if not self.spark.catalog.databaseExists(name):
            raise RuntimeError(f"the catalog doesn't list the database {self.name}")

    def replace_view(self, name: str, query: str) -> None:
        """Create a view, or atomically replace its query if it exists."""
        self.create()
        view = f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS {query}")

    def set_aside(self, folder: Location) -> Location:
        """Archive a folder under ``_superseded`` and return its new location."""
        archive_folder = Location(self.spark, f"{self.base}/{SUPERSEDED}")
        timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
        return folder.rename(archive_folder.new_folder(timestamp) / folder.name)


class ExternalTable:
    """An external (unmanaged) catalog table stored at ``<base>/<table name>``."""

    def __init__(self, database: Database, definition: TableDefinition):
        self.spark = database.spark
        self.database = database
        self.definition = definition
        self.name = (
            f"{_quote_identifier(database.name)}.{_quote_identifier(definition.name)}"
        )
        self.path = f"{database.base}/{definition.name}"
        self._verified = False

    def create(self) -> None:
        """Create the table, or validate its schema and location if it already exists.

        Partitions already in storage are registered on creation. This lets a run resume from an
        earlier one even with Spark's in-memory catalog, which is lost when the application exits.
        """
        if self._verified:
            return
        if self.spark.catalog.tableExists(self.name):
            self._verify_existing()
        else:
            self.database.create()
            folder = Location(self.spark, self.path)
            folder.make_folder()
            self.spark.sql(self._create_statement())
            if self.definition.partition_column and folder.names():
                self.discover_partitions()
        self._verified = True

    def read(self) -> DataFrame:
        self.create()
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the entire table and return the new row count.

        The old data stays readable until the write completes, so a failed write loses nothing and
        ``df`` may be derived from the table itself. It is then archived under ``_superseded``.
        """
        self.create()
        require_exact_schema(df.schema, self.definition.schema, self.name)
        existing_entries = Location(self.spark, self.path).names()
        count = self._exchange(df) if existing_entries else self._fill(df, self.path)
        if self.definition.partition_column:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)
        return count

    def replace_partitions(self, df: DataFrame, values: Sequence[Any]) -> int:
        """Overwrite and register the given partitions, and return their total row count.

        Partitions left empty are dropped from the catalog.
        """
        self.create()
        return self.register_partitions(self.write_partitions(df, values))

    def register_partitions(self, counts: Mapping[Any, int]) -> int:
        """Sync the catalog with the result of ``write_partitions``; return the total row count."""
        self.add_partitions([value for value, count in counts.items() if count])
        self.drop_partitions([value for value, count in counts.items() if not count])
        self.spark.catalog.refreshTable(self.name)
        return sum(counts.values())

    def merge_partitions(self, df: DataFrame) -> int:
        """Overwrite and register the partitions present in ``df``, and return the row count."""
        self.create()
        require_exact_schema(df.schema, self.definition.schema, self.name)
        count, values = overwrite_partitions(
            df, self.path, self.definition.partition_column
        )
        self.add_partitions(values)
        self.spark.catalog.refreshTable(self.name)
        return count

    def write_partitions(self, df: DataFrame, values: Sequence[Any]) -> dict[Any, int]:
        """Overwrite the given partitions in storage without updating the catalog."""
        require_exact_schema(df.schema, self.definition.schema, self.name)
        return replace_partitions(
            df, self.path, self.definition.partition_column, values
        )

    def write_each_partition(
        self, get_partition_df: Callable[[Any], DataFrame], values: Sequence[Any]
    ) -> dict[Any, int]:
        """Run one ``write_partitions`` job per value to avoid sorting by the partition column."""
        partition_dfs = {value: get_partition_df(value) for value in values}
        writes = [
            partial(self.write_partitions, df, [value])
            for value, df in partition_dfs.items()
        ]
        results = run_concurrently(self.spark, *writes)
        return {value: counts[value] for value, counts in zip(partition_dfs, results)}

    def add_partitions(self, values: Sequence[Any]) -> None:
        """Add the given partitions to the catalog if they aren't already registered."""
        if values:
            partition_specs = " ".join(self._partition(value) for value in values)
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )

    def drop_partitions(self, values: Sequence[Any]) -> None:
        """Drop the given partitions from the catalog without deleting their files."""
        if values:
            partition_specs = ", ".join(self._partition(value) for value in values)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def retire_partitions(self, values: Sequence[Any]) -> None:
        """Drop the given partitions from the catalog and archive their folders."""
        self.drop_partitions(values)
        for value in values:
            partition_path = f"{self.path}/{self.definition.partition_column}={value}"
            self.database.set_aside(Location(self.spark, partition_path))

    def discover_partitions(self) -> None:
        """Register every partition folder under the table's location."""
        self.spark.catalog.recoverPartitions(self.name)

    def partitions(self) -> DataFrame:
        """Return the registered partitions as a ``partition_name`` column, e.g. ``day=value``."""
        self.create()
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").toDF("partition_name")

    def partition_values(self) -> list[str]:
        """Return the registered partition values as sorted strings."""
        return sorted(name.partition("=")[2] for (name,) in self.partitions().collect())

    def partition_sizes(self) -> dict[Any, int]:
        """Return the row count of each non-empty registered partition, using Parquet footers."""
        # Aggregate pushdown needs the V2 Parquet reader. Use a new session to leave the caller's
        # configuration unchanged.
        session = self.spark.newSession()
        column = self.definition.partition_column
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        values = self.partition_values()
        df = read_partitions(session, self.path, self.definition.schema, column, values)
        return {
            value: count
            for value, count in df.groupBy(column).count().collect()
            if count
        }

    def _fill(self, df: DataFrame, path: str) -> int:
        column = self.definition.partition_column
        return (
            overwrite_partitions(df, path, column)[0]
            if column
            else replace_folder(df, path)
        )

    def _exchange(self, df: DataFrame) -> int:
        """Write to a staging folder, then swap it in as the table's folder."""
        base_folder = Location(self.spark, self.database.base)
        staging_folder = (base_folder / "_drafts").new_folder(self.definition.name)
        try:
            count = self._fill(df, staging_folder.path)
        except Exception:
            staging_folder.remove()
            raise
        table_folder = Location(self.spark, self.path)
        backup_folder = self.database.set_aside(table_folder)
        try:
            staging_folder.rename(table_folder)
        except Exception:
            backup_folder.rename(table_folder)
            raise
        return count

    def _create_statement(self) -> str:
        column = self.definition.partition_column
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(column)})" if column else ""
        )
        return (
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self.name} ({self.definition.schema.toDDL()}) "
            f"USING PARQUET {partition_clause} COMMENT {_quote_literal(self.definition.comment)} "
            f"LOCATION {_quote_literal(self.path)}"
        )

    def _verify_existing(self) -> None:
        require_exact_schema(
            self.spark.table(self.name).schema, self.definition.schema, self.name
        )
        table_metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name}"
        ).collect()
        location = [
            row.data_type for row in table_metadata if row.col_name == "Location"
        ][-1]
        if Location(self.spark, location).qualified() != self.path:
            raise ValueError(f"{self.name} lies at {location}, not at {self.path}")

    def _partition(self, value: Any) -> str:
        return f"PARTITION ({_quote_identifier(self.definition.partition_column)} = {_quote_literal(value)})"


def publish_table(
    df: DataFrame, name: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the catalog table ``name`` for analysts to query with SQL, and read it back."""
    schema = build_schema(
        **{field.name: field.dataType for field in df.schema.toNullable()}
    )
    definition = TableDefinition(name, "Replaced whole by each run of its job.", schema)
    table = ExternalTable(database or Database(df.sparkSession), definition)
    log.info("%s: %d rows stored in %s", table.name, table.replace(df), table.path)
    return table.read()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: Any) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
