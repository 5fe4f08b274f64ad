"""Helpers for inspecting DataFrames and comparing them with SQL over the same raw tables."""

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from coverbook.schemas import INCREMENTAL_TABLES, RAW_TABLES


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in values(df, column)]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under a folder, recursively."""
    files = Path(folder.removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in files if path.is_file()}


def run_sql(raw_base: str, sql: str, as_of_date: date = date.max) -> pa.Table:
    """Run a DuckDB query over the raw tables under a base path, as of an extract date."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            folder = Path(raw_base, table)
            files = f"{folder}/*.parquet" if folder.is_dir() else f"{folder}.parquet"
            predicate = (
                f"extract_date <= '{as_of_date}'"
                if table in INCREMENTAL_TABLES
                else "true"
            )
            connection.read_parquet(files).filter(predicate).create_view(table)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df: DataFrame, raw_base: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, including duplicates.

    Floats are compared to ten significant digits.
    """
    actual = _without_time_zone(df.toArrow())
    expected = run_sql(raw_base, sql)
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"


def _without_time_zone(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def _normalize_value(value):
    if isinstance(value, float):
        # Adding zero normalizes -0.0 to 0.0.
        return f"{value + 0.0:.10g}"
    return tuple(value) if isinstance(value, list) else value
