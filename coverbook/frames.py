"""Utilities for building and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target partition size; a single task can comfortably process this many narrow rows.
ROWS_PER_TASK = 250_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literals embedded in the plan, avoiding Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).where(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def diff_rows(
    rows: DataFrame,
    other_df: DataFrame,
    diff_col: str = "surplus",
    expected: int | None = None,
) -> DataFrame:
    """Return rows whose counts differ between two DataFrames, with the signed count difference.

    ``diff_col`` is the count in ``rows`` minus the count in ``other_df``. Pass the estimated
    combined row count as ``expected`` to bound the partition size for the comparison.
    """
    signed_df = rows.withColumn(diff_col, lit(1)).unionByName(
        other_df.withColumn(diff_col, lit(-1))
    )
    if expected is not None:
        signed_df = dealt_by(signed_df, rows.columns, expected)
    diff_df = signed_df.groupBy(*rows.columns).agg(
        F.sum(diff_col).cast("int").alias(diff_col)
    )
    return diff_df.where(col(diff_col) != 0)


def estimate_partitions(rows: int) -> int:
    """Estimate the number of partitions for a row count, based on ``ROWS_PER_TASK``."""
    return rows // ROWS_PER_TASK + 1


def partition_by_row_count(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce based on a known maximum row count to avoid small tasks and output files."""
    return rows.coalesce(estimate_partitions(max_rows))


def dealt_by(rows: DataFrame, columns: Sequence[str], expected: int) -> DataFrame:
    """Repartition by ``columns``, deriving the partition count from the ``expected`` row count.

    Aggregating by the same columns then needs no further shuffle, and each task holds only its
    own partition's groups.
    """
    return rows.repartition(estimate_partitions(expected), *columns)


def fields(struct_col: str, field_names: Sequence[str]) -> Column:
    """Select fields into a new struct in the given order; all are null if the source is null."""
    return struct(*[f"{struct_col}.`{name}`" for name in field_names])


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on expensive derived columns.

    Spark pushes a filter below the projection that computes its columns, evaluating them twice.
    A generator that emits zero or one row is not pushed down.
    """
    match_generator = explode(when(condition, array(lit(True))))
    return rows.withColumn("_kept", match_generator).drop("_kept")


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's keys."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a ``with`` block. Partitions are recomputed on executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
