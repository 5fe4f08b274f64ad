"""Helper for evaluating column expressions on sample values."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from coverbook.frames import create_literal_df
from coverbook.schemas import STRING, build_schema


def evaluate_expression(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    inputs: Iterable,
    data_type: DataType = STRING,
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    inputs = list(inputs)
    df = create_literal_df(
        spark, [(value,) for value in inputs], build_schema(value=data_type)
    )
    return dict(
        zip(inputs, (row[0] for row in df.select(column_fn(col("value"))).collect()))
    )
