"""Read and write the Parquet folders used to pass data between jobs."""

import json
import re
from collections.abc import Callable, Sequence
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, lit, to_json
from pyspark.sql.types import StructType

from coverbook.frames import create_empty_df
from coverbook.schemas import require_columns
from coverbook.sources.absent import (
    with_sentinel_defaults,
    require_columns_in_every_file,
    strip_sentinel_defaults,
)
from coverbook.sources.files import Location, JsonRecordStore

V = TypeVar("V")

_GLOB_CHARS = re.compile(r"[][{}*?]")


def read_folder(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    nested: bool = False,
) -> DataFrame:
    """Read one or more Parquet folders with an explicit schema, skipping schema inference.

    With ``nested``, files are listed recursively and partition discovery is disabled.
    """
    reader = spark.read.schema(schema)
    paths = [path] if isinstance(path, str) else path
    return reader.parquet(*paths, recursiveFileLookup=nested).select(*schema.names)


def read_with_schema_check(
    spark: SparkSession,
    path: str,
    schema: StructType,
    nested: bool = False,
    only: Sequence[str] = (),
) -> DataFrame:
    """Read and validate an externally written folder, or just the subfolders listed in ``only``.

    Raises if the folder doesn't exist or any file is missing a column, which an explicit schema
    alone would silently read as null.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"{path} is missing")
    reader = spark.read.schema(with_sentinel_defaults(schema))
    if only and not nested:
        reader = reader.option("basePath", path)
    df = reader.parquet(*only or [path], recursiveFileLookup=nested)
    files = df._jdf.inputFiles()
    if len(files):
        first_file = files[0]
        file_schema = StructType(
            [field for field in schema if f"/{field.name}=" not in first_file]
        )
        escaped_path = _GLOB_CHARS.sub(r"\\\g<0>", unquote(first_file))
        require_columns(
            spark.read.parquet(escaped_path).schema, file_schema, first_file
        )
    if len(files) > 1:
        require_columns_in_every_file(df.select(*file_schema.names))
    return strip_sentinel_defaults(df, schema)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Sequence[V]
) -> DataFrame:
    """Read the given partitions, skipping missing ones, without listing any other partitions."""
    partition_paths = [f"{path}/{column}={value}" for value in values]
    existing_paths = [
        folder for folder in partition_paths if Location(spark, folder).exists()
    ]
    if not existing_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*existing_paths).select(*schema.names)


def overwrite_folder(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return read_folder(rows.sparkSession, path, rows.schema)


def read_or_create_table(
    spark: SparkSession, base_path: str, name: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read a table under ``base_path``, building and writing it first if it doesn't exist.

    A write is visible only after it is committed, so partial output is never read. If two jobs
    write concurrently, both use the copy that was committed first.
    """
    commit_log = JsonRecordStore(spark, f"{base_path}/_tables")
    if name not in commit_log.names():
        output_folder = Location(spark, base_path).new_folder(name)
        build_df().write.parquet(output_folder.path, mode="overwrite")
        try:
            commit_log.add(name, {"folder": output_folder.name})
        except FileExistsError:
            output_folder.remove()
    return spark.read.parquet(f"{base_path}/{commit_log.read(name)['folder']}")


def replace_folder(rows: DataFrame, path: str, counting: Column | None = None) -> int:
    """Overwrite a folder and return the count of all rows, or of those matching ``counting``."""
    observation = Observation()
    count_expr = count_if(lit(True) if counting is None else counting)
    rows.observe(observation, count_expr.alias("rows")).write.parquet(
        path, mode="overwrite"
    )
    return observation.get["rows"]


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Sequence[V]
) -> dict[V, int]:
    """Overwrite only the given partitions. Every row must belong to one of them.

    Returns the row count per partition. Partitions that receive no rows are truncated, which
    dynamic partition overwrite doesn't do by itself.
    """
    observation = Observation()
    count_exprs = [
        count_if(col(column) == lit(value)).alias(str(value)) for value in values
    ]
    observed_df = rows.observe(observation, *count_exprs)
    if len(values) == 1:
        # Spark sorts all rows by the partition column unless it can tell the column is constant.
        observed_df = observed_df.withColumn(column, lit(values[0]))
    writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=column)

    metrics = observation.get
    counts = {value: metrics[str(value)] for value in values}
    for value in values:
        partition_path = f"{path}/{column}={value}"
        if counts[value] == 0 and Location(rows.sparkSession, partition_path).exists():
            rows.drop(column).where(lit(False)).write.parquet(
                partition_path, mode="overwrite"
            )
    return counts


def overwrite_partitions(rows: DataFrame, path: str, column: str) -> tuple[int, list]:
    """Overwrite the partitions present in ``rows``; return the row count and partition values.

    Rebalancing coalesces small partitions and splits large ones to produce well-sized files.
    """
    observation = Observation()
    values_expr = to_json(collect_set(column)).alias("values")
    rebalanced_df = rows.hint("rebalance", column)
    writer = rebalanced_df.observe(
        observation, count("*").alias("rows"), values_expr
    ).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", column
    )
    return observation.get["rows"], sorted(json.loads(observation.get["values"]))
