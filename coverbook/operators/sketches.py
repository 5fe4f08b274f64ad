"""Find a column's most frequent values (heavy hitters) without shuffling the column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Sketches are first merged into this many buckets, so that no single task merges all of them.
SKETCH_MERGE_TASKS = 512

# The largest sketch size that Spark accepts.
MAX_COUNTERS = 1_000_000


def find_frequent_values(
    df: DataFrame, group_cols: Sequence[str], min_fraction: float, num_counters: int
) -> DataFrame:
    """Return every ``key_value`` with roughly ``min_fraction`` or more of its group's rows.

    Null counts as a value. Adds the group's exact ``total_rows`` and the value's ``approx_rows``,
    which overestimates by less than ``3 * total_rows / num_counters``. Only sketches with that
    many counters are shuffled, regardless of cardinality.
    """
    sketch_size = lit(min(num_counters, MAX_COUNTERS))
    sketch = col("sketch")
    partial_sketches = df.groupBy(
        *group_cols, spark_partition_id() % SKETCH_MERGE_TASKS
    ).agg(
        call_function("approx_top_k_accumulate", col("key_value"), sketch_size).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    merged = partial_sketches.groupBy(*group_cols).agg(
        call_function("approx_top_k_combine", sketch, sketch_size).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = inline(call_function("approx_top_k_estimate", sketch, sketch_size))
    estimates = merged.select(
        *group_cols, top_k.alias("key_value", "approx_rows"), "total_rows"
    )
    return estimates.where(col("approx_rows") >= col("total_rows") * min_fraction)
