"""Raw table profiling, used to define validation rules and choose partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructField

from coverbook.frames import create_literal_df, union_all
from coverbook.functions.text import is_missing_token
from coverbook.operators.sketches import find_frequent_values
from coverbook.plans.book import Source, open_book
from coverbook.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    RAW_TABLES,
    STRING,
    build_schema,
)

# Columns in which a group contract appears as a hot key.
GROUPING_COLUMNS = (
    ("policies_raw", "customer_id"),
    ("schedules_raw", "policy_id"),
    ("payments_raw", "policy_id"),
)

# Number of counters per frequent-items sketch. Keeps the count error under 0.1% of all rows.
SKETCH_COUNTERS = 3_000


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, distinct and placeholder counts and the maximum length per column.

    Each table is scanned once, unpivoted and counted by value, so a frequent value is
    shuffled only once per task.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(table, field) for table, df in tables.items() for field in df.schema]

    def build_cells(table: str) -> Column:
        return array(
            *[
                _to_typed_cell(i, field)
                for i, (name, field) in enumerate(columns)
                if name == table
            ]
        )

    cells_df = union_all(
        df.select(inline(build_cells(table))) for table, df in tables.items()
    )
    is_null = col("text").isNull() & col("whole").isNull() & col("real").isNull()
    metrics_df = (
        cells_df.groupBy(*cells_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when(is_missing_token(col("text")), col("count"))).alias(
                "token_count"
            ),
            F.max(length("text")).alias("max_length"),
        )
    )
    metadata_df = create_literal_df(
        spark,
        [
            (i, table, field.name, field.dataType == STRING)
            for i, (table, field) in enumerate(columns)
        ],
        build_schema(
            column_no=INT, table_name=STRING, column_name=STRING, is_text=BOOLEAN
        ),
    )
    return (
        metadata_df.join(metrics_df, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "token_count"])
        .withColumn("token_count", when(col("is_text"), col("token_count")))
        .drop("column_no", "is_text")
    )


def profile_raw_tables(
    spark: SparkSession, source: Source, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Profile every raw column for nulls, placeholders, cardinality and maximum length."""
    return profile_columns(open_book(spark, source).raw_tables(tables))


def approx_heavy_keys(
    spark: SparkSession, source: Source, least_share: float = 0.00375
) -> DataFrame:
    """Find hot customer and policy keys in the raw tables, such as group contracts.

    At the default threshold, every key with at least 0.5% of the rows is returned, and none
    with under 0.25%.
    """
    tables = open_book(spark, source).raw_tables(
        [table for table, _ in GROUPING_COLUMNS]
    )
    keys_df = union_all(
        tables[table].select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("key_value"),
        )
        for table, column in GROUPING_COLUMNS
    )
    group_columns = ["table_name", "column_name"]
    return find_frequent_values(
        keys_df.dropna(), group_columns, least_share, SKETCH_COUNTERS
    )


def _to_typed_cell(column_index: int, field: StructField) -> Column:
    """Wrap a value in a struct, in the string, bigint or double field that fits its type.

    This is cheaper than casting every value to a string.
    """
    value = unix_date(field.name) if field.dataType == DATE else col(field.name)
    target_type = field.dataType if field.dataType in (STRING, DOUBLE) else BIGINT
    typed_fields = [
        (value if data_type == target_type else lit(None)).cast(data_type).alias(name)
        for name, data_type in (("text", STRING), ("whole", BIGINT), ("real", DOUBLE))
    ]
    return struct(lit(column_index).alias("column_no"), *typed_fields)
