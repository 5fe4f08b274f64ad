"""Prefilter a large table by the keys of a smaller one, without shuffling the large table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    expr,
    xxhash64,
)

from coverbook.frames import join_null_safe
from coverbook.operators.skew import estimate_size_bytes, fits_broadcast

# Broadcasts are collected on the driver first, so larger key sets are sent as a Bloom filter.
MAX_EXACT_MATCH_BYTES = 1 << 20

# The filter has one row per block of four 64-bit words, and a key sets one bit in each word of its
# block. At this load it uses about two bytes per key and has a 1% false positive rate.
KEYS_PER_BLOCK = 24

# Small key sets get spare capacity, and the bit array is capped at 16 MiB. Beyond 12 million keys
# the false positive rate rises instead, to about one in eight at 30 million.
MIN_BLOCKS = 1 << 13
MAX_BLOCKS = 1 << 19

# For each word in a block, the offset of the hash bits that select which bit to set.
_HASH_BIT_OFFSETS = {f"_word_{index}": 40 + 6 * index for index in range(4)}


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated to be small enough to broadcast for exact matching."""
    return fits_broadcast(df) and estimate_size_bytes(df) <= MAX_EXACT_MATCH_BYTES


def observe_approx_key_count(
    action: Callable[[DataFrame], object], df: DataFrame, key: Column | str
) -> int:
    """Run an action that reads all of ``df`` and return the approximate distinct key count."""
    observation = Observation()
    action(df.observe(observation, approx_count_distinct(xxhash64(key)).alias("keys")))
    return observation.get["keys"]


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Return all rows whose keys occur in ``keys_df`` (null-safe), plus possible false positives.

    Small key sets are matched exactly; larger ones use a blocked Bloom filter. An approximate
    ``key_count`` skips the scan that sizes the filter; a wrong count never drops a matching row.
    """
    return split_by_keys(df, keys_df, keys, key_count)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the ``prefilter_by_keys`` result and the rest, which can skip a join."""
    keys_df = keys_df.select(*[col(key).cast(df.schema[key].dataType) for key in keys])
    if is_broadcastable(keys_df):
        exact_keys = broadcast(keys_df)
        return join_null_safe(df, exact_keys, keys, "semi"), join_null_safe(
            df, exact_keys, keys, "anti"
        )
    bloom_filter, might_contain = _build_bloom_filter(keys_df, keys, key_count)
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str], key_count: int | None
) -> tuple[DataFrame, list[Column]]:
    """Return a Bloom filter sized for the key count, and the join conditions that probe it."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    if key_count is None:
        (key_count,) = keys_df.agg(approx_count_distinct(expr(hash_sql))).first()
    num_blocks = min(max(key_count // KEYS_PER_BLOCK, MIN_BLOCKS), MAX_BLOCKS)
    block_index = expr(f"pmod({hash_sql}, {num_blocks})")
    bit_masks = {
        word: expr(f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))")
        for word, offset in _HASH_BIT_OFFSETS.items()
    }
    words = [bit_or(mask).alias(word) for word, mask in bit_masks.items()]
    blocks = keys_df.groupBy(block_index.alias("_block")).agg(*words)
    bit_checks = [mask.bitwiseAND(col(word)) != 0 for word, mask in bit_masks.items()]
    return broadcast(blocks), [block_index == col("_block"), *bit_checks]
