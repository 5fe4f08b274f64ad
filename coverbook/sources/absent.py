"""Detect columns that are missing from only some files of a Parquet table.

Spark reads a missing column as null, or as its default value if the schema declares one. Each
column is given a sentinel default that never occurs in source data, so a row containing the
sentinel identifies a file with a missing column.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from coverbook.frames import union_all
from coverbook.schemas import (
    AMOUNT,
    BIGINT,
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    STRING,
    SchemaMismatchError,
)

# Sentinel values as SQL literals, one per source column type. They fall outside the value range
# of any real file.
_SENTINELS = {
    BIGINT: "-9223372036854770001L",
    INT: "-2147480001",
    DOUBLE: "-1.7976931340001E308D",
    AMOUNT: "-9999999990.01BD",
    STRING: "'\U0010fffd absent'",
    DATE: "DATE '+12345-06-07'",
    TIMESTAMP: "TIMESTAMP '+12345-06-07 08:09:10Z'",
}

# Files may lack min/max statistics for these types, so their columns are scanned separately.
_TYPES_WITHOUT_STATISTICS = (DOUBLE, TIMESTAMP)


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Add defaults to the schema so that a column missing from a file is read as its sentinel."""
    defaults = {
        dtype: {"EXISTS_DEFAULT": sentinel} for dtype, sentinel in _SENTINELS.items()
    }
    fields = [
        StructField(f.name, f.dataType, True, defaults.get(f.dataType)) for f in schema
    ]
    return StructType(fields)


def require_columns_in_every_file(df: DataFrame) -> None:
    """Raise an error naming the file and column if any row contains a sentinel.

    ``df`` must be read using ``with_sentinel_defaults``. The scan runs on the executors, which
    use Parquet footer statistics to skip the rows of valid files.
    """
    error_dfs = []
    supported = [field for field in df.schema if field.dataType in _SENTINELS]
    for lacks_stats in (False, True):
        fields = [
            f
            for f in supported
            if (f.dataType in _TYPES_WITHOUT_STATISTICS) == lacks_stats
        ]
        if fields:
            invalid_df = df.where(reduce(or_, map(_is_sentinel, fields)))
            error_dfs.append(
                invalid_df.select(_missing_column_message(fields).alias("complaint"))
            )
    if message := union_all(error_dfs).agg(F.min("complaint")).first()[0]:
        raise SchemaMismatchError(message)


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Add a lazy check that fails the query if a row contains a sentinel.

    ``df`` must be read using ``with_sentinel_defaults`` and may be a streaming DataFrame.
    """
    message = _missing_column_message(df.schema.fields)
    validated_df = df.where(
        when(message.isNull(), True).otherwise(raise_error(message))
    )
    return strip_sentinel_defaults(validated_df, df.schema)


def strip_sentinel_defaults(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and clear their metadata, as defaults must not be persisted."""
    return df.select(*[col(name).alias(name, metadata={}) for name in schema.names])


def _is_sentinel(field: StructField) -> Column:
    return col(field.name) == expr(_SENTINELS[field.dataType])


def _missing_column_message(fields: list[StructField]) -> Column:
    missing_column = coalesce(
        *[when(_is_sentinel(field), field.name) for field in fields]
    )
    return concat(
        "_metadata.file_path", lit(": column "), missing_column, lit(" is missing")
    )
