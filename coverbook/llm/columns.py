"""Helpers for applying Arrow batch functions to DataFrame columns."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    xxhash64,
)

from coverbook.llm.arrays import slice_by_weight, to_numpy
from coverbook.llm.workers import distribute_sources

# Limit on the text bytes or list elements passed to a function per call. Worker memory usage is a
# small multiple of this, or of the longest text.
SLICE_SIZE = 2 << 20

Batches = Iterator[pa.RecordBatch]


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that distinguishes documents even if ids are null or duplicated."""
    return concat_ws(":", col(id_col).cast("string"), xxhash64(col(text_col)))


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of strings or lists into consecutive slices of bounded total size."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_weight(to_numpy(length_func(values).fill_null(0)), SLICE_SIZE)


def apply_batched(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply a vectorized function to a string or list column in slices of bounded size."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                yield func(batch[row_slice])
                # Arrow retains freed pages, which would count against the executor's memory.
                pa.default_memory_pool().release_unused()

    distribute_sources(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)(values)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this library to the Arrow batches of each partition."""
    distribute_sources(df.sparkSession)
    return df.mapInArrow(func, schema)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct)
    fields = {
        field: col(temp_col)[field]
        for field in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)
