"""Hot key detection and salted joins for skewed data."""

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    create_map,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from coverbook.operators.sketches import find_frequent_values

# Keys at or below this row count are never worth splitting, whatever their share of the data.
HOT_KEY_ROWS_SETTING = "spark.coverbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 30_000

# Salt buckets are assigned to tasks by hash, so each is kept well below the average task size.
SALT_BUCKETS_PER_TASK = 8

# This many sketch counters per task bounds a key's count error to a third of the average task size.
COUNTERS_PER_TASK = 9

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key column, each mapped to its number of salt buckets."""

    key: str
    pieces: dict[Any, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def piece_count(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 for a non-skewed key."""
        key = col(self.key)
        num_buckets = when(key.isNull(), self.pieces.get(None, 1))
        non_null_keys = {
            value: count for value, count in self.pieces.items() if value is not None
        }
        if non_null_keys:
            bucket_map = create_map(
                *[lit(item) for pair in non_null_keys.items() for item in pair]
            )
            num_buckets = num_buckets.when(
                key.isin(*non_null_keys), element_at(bucket_map, key)
            )
        return num_buckets.otherwise(1)

    def is_hot(self) -> Column:
        return self.piece_count() > 1


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> HotKeys:
    """Find the values of ``key``, including null, that have at least ``1 / tasks`` of the rows.

    The number of hot keys is thus bounded by ``tasks``, which defaults to the shuffle partition
    count. Hot keys only affect how work is partitioned, never query results.
    """
    if tasks == 1:
        return HotKeys(key, {})
    tasks = tasks or get_shuffle_partitions(df)
    threshold = _get_hot_key_threshold(df)

    key_values = df.select(lit(key).alias("key"), col(key).alias("key_value"))
    frequent_keys = find_frequent_values(
        key_values, ["key"], 1 / tasks, COUNTERS_PER_TASK * tasks
    )
    num_buckets = ceil(
        col("approx_rows") / col("total_rows") * tasks * SALT_BUCKETS_PER_TASK
    )
    hot_keys_df = frequent_keys.where(col("approx_rows") > threshold).select(
        "key_value", num_buckets
    )
    return HotKeys(key, dict(hot_keys_df.collect()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    weigh: DataFrame | HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` with an inner, left, semi or anti join.

    ``lookup_df`` is broadcast if it is small enough. Otherwise hot keys are salted with a hash of
    the ``spread_by`` column, which is deterministic across task retries, and only the lookup
    rows for those keys are replicated to every salt bucket.

    If given, ``weigh`` is used for hot key detection: a DataFrame with a similar key distribution
    that is cheaper to scan, such as the raw table behind ``df``. It may also be a precomputed
    ``HotKeys``.

    If given, ``tasks`` overrides the session's partition count for a shuffle join.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *join_keys)
            right = right.repartition(tasks, *join_keys)
        return left.join(right, list(join_keys), how)

    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    hot_keys = weigh
    if not isinstance(hot_keys, HotKeys):
        hot_keys = find_hot_keys(df if weigh is None else weigh, key, tasks)
    if not hot_keys:
        return shuffle_join(df, lookup_df, key)
    num_buckets = hot_keys.piece_count()
    salted = df.withColumn(_SALT, pmod(xxhash64(spread_by), num_buckets).cast("int"))
    replicated = lookup_df.withColumn(_SALT, explode(sequence(lit(0), num_buckets - 1)))
    return shuffle_join(salted, replicated, key, _SALT).drop(_SALT)


def join_many_to_many(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Inner join like ``skew_join``, where both sides may have many rows per key.

    A key's cost is the product of its row counts on both sides. Hot keys are salted on a 2D grid:
    each side is hashed along one axis and replicated along the other, and cells join independently.
    """
    if fits_broadcast(right_df):
        return left_df.join(broadcast(right_df), key)
    left_buckets, right_buckets = _compute_salt_grids(
        left_df if weigh is None else weigh, right_df, key, spread_by
    )
    if not left_buckets:
        return left_df.join(right_df, key)

    def compute_salt(hot_keys: HotKeys, *columns: str) -> Column:
        return pmod(xxhash64(*columns), hot_keys.piece_count()).cast("int")

    def explode_salts(hot_keys: HotKeys) -> Column:
        return explode(sequence(lit(0), hot_keys.piece_count() - 1))

    salted_left = left_df.withColumn(
        "_down", compute_salt(left_buckets, spread_by)
    ).withColumn("_across", explode_salts(right_buckets))
    salted_right = right_df.withColumn(
        "_across", compute_salt(right_buckets, *right_df.columns)
    )
    salted_right = salted_right.withColumn("_down", explode_salts(left_buckets))
    # Set the partition count explicitly, or AQE would coalesce partitions based on input size.
    join_keys = [key, "_down", "_across"]
    tasks = get_shuffle_partitions(left_df)
    joined = salted_left.repartition(tasks, *join_keys).join(
        salted_right.repartition(tasks, *join_keys), join_keys
    )
    return joined.drop("_down", "_across")


def _compute_salt_grids(
    left_df: DataFrame, right_df: DataFrame, key: str, spread_by: str
) -> tuple[HotKeys, HotKeys]:
    """Return each side's salt bucket counts for keys with at least one task's share of output."""
    tasks = get_shuffle_partitions(left_df)
    left_stats, right_stats = (
        df.groupBy(key).agg(
            F.count("*").alias(side),
            (F.min(salt_hash) < F.max(salt_hash)).alias(f"{side}_varies"),
        )
        for side, df, salt_hash in (
            ("left", left_df, xxhash64(spread_by)),
            ("right", right_df, xxhash64(*right_df.columns)),
        )
    )
    key_stats = left_stats.join(right_stats, key).withColumn(
        "pairs", col("left") * col("right").cast("double")
    )
    output_fraction = col("pairs") / key_stats.agg(F.sum("pairs")).scalar()
    candidates = key_stats.where(
        col("pairs") > _get_hot_key_threshold(left_df)
    ).withColumn("tasks", output_fraction * tasks)
    left_buckets, right_buckets = {}, {}
    for row in candidates.where(col("tasks") >= 1).collect():
        num_cells = math.ceil(row.tasks * SALT_BUCKETS_PER_TASK)
        balanced_buckets = min(
            num_cells, math.ceil(math.sqrt(num_cells * row.right / row.left))
        )
        right_buckets[row[key]] = (
            (balanced_buckets if row.left_varies else num_cells)
            if row.right_varies
            else 1
        )
        left_buckets[row[key]] = math.ceil(num_cells / right_buckets[row[key]])
    return HotKeys(key, left_buckets), HotKeys(key, right_buckets)


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
