"""Link 64-bit fingerprints within a small Hamming distance using a byte-position inverted index.

Fingerprints at most ``d`` bits apart agree in at least ``8 - d`` byte positions. The index keeps a
posting list per (position, byte), counts how many lists each pair shares, and computes the Hamming
distance only for pairs that reach that minimum.

A single global index would have posting lists holding 1/256 of the corpus. It is therefore
partitioned into *buckets* (the ``cell`` column) of fingerprints that agree on a *band* of three
positions. Bands are chosen so that any ``8 - d`` positions contain at least one, which misses no
pairs and shrinks the posting lists to 1/2^32 of the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from coverbook.llm.arrays import concat_ranges, slice_by_weight
from coverbook.llm.columns import Batches, map_batches
from coverbook.operators.skew import skew_join
from coverbook.sources.scratch import materialize_with_count

FINGERPRINT_BYTES = 8
MAX_BAND_BYTES = 3

# A bucket key packs a bitmask of the band's positions above the byte values at those positions.
BAND_SHIFT = 8 * MAX_BAND_BYTES

# Buckets with more than twice this many fingerprints are split across tasks.
TILE_SIZE = 512

MAX_COMPARISONS_PER_BATCH = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the connected components of pairs within ``max_distance``.

    ``fingerprint`` values must be distinct. Each task reduces its verified pairs to a spanning
    forest, so the edge count grows with the number of fingerprints even in dense clusters.
    """
    if not 0 <= max_distance <= FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BYTES - 2}")
    bucket_keys = array(
        *[
            expr(_bucket_key_sql(band))
            for band in select_bands(FINGERPRINT_BYTES - max_distance)
        ]
    )
    entries = fingerprints.select(explode(bucket_keys).alias("cell"), "fingerprint")
    tiled = _tile_skewed_buckets(entries, tile_size).select(
        "cell", "tiles", "fingerprint"
    )
    grouped = tiled.repartition("cell", "tiles").sortWithinPartitions("cell", "tiles")
    return map_batches(
        grouped,
        partial(_build_spanning_forests, max_distance=max_distance),
        "a long, b long",
    )


def select_bands(min_shared: int) -> list[tuple[int, ...]]:
    """Greedily select a few bands such that any ``min_shared`` byte positions contain one."""
    candidates = list(
        combinations(range(FINGERPRINT_BYTES), min(MAX_BAND_BYTES, min_shared - 1))
    )
    uncovered, bands = (
        list(map(set, combinations(range(FINGERPRINT_BYTES), min_shared))),
        [],
    )
    while uncovered:
        best = max(
            candidates,
            key=lambda band: sum(subset.issuperset(band) for subset in uncovered),
        )
        uncovered = [subset for subset in uncovered if not subset.issuperset(best)]
        bands.append(best)
    return bands


def _bucket_key_sql(band: tuple[int, ...]) -> str:
    band_mask = sum(1 << position for position in band) << BAND_SHIFT
    byte_exprs = [
        f"shiftleft(shiftright(fingerprint, {8 * position}) & 255, {8 * index})"
        for index, position in enumerate(band)
    ]
    return " | ".join([f"{band_mask}L", *byte_exprs])


def _tile_skewed_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Hash skewed buckets into tiles and add ``tiles``, a key for each unordered tile pair."""
    tile_counts = entries.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("count")
    )
    skewed_buckets, num_skewed = materialize_with_count(
        tile_counts.where(col("count") > 2)
    )
    if not num_skewed:
        return entries.withColumn("tiles", lit(0).cast("long"))
    with_counts = skew_join(
        entries, skewed_buckets, "cell", "left", spread_by="fingerprint"
    )
    num_tiles = coalesce("count", lit(2))
    tile = pmod(xxhash64("fingerprint"), num_tiles)
    other_tiles = array_remove(sequence(lit(0), num_tiles - 1), tile)
    paired = with_counts.withColumn("other", explode(other_tiles))
    return paired.withColumn(
        "tiles", least(tile, "other") * num_tiles + greatest(tile, "other")
    )


def _build_spanning_forests(batches: Batches, max_distance: int) -> Batches:
    for rows in _rebatch_by_group(batches):
        group_ids = np.cumsum(_is_group_start(rows))
        non_singleton = np.bincount(group_ids)[group_ids] > 1
        if not non_singleton.any():
            continue
        bucket_keys = rows[non_singleton, 0]
        fingerprints = rows[non_singleton, 2]
        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        for left, right in _find_close_pairs(
            group_ids[non_singleton], bucket_keys, fingerprints, max_distance
        ):
            roots = _union_components(roots, nodes[left], nodes[right])
        non_root = roots != np.arange(len(values))
        yield pa.record_batch({"a": values[roots[non_root]], "b": values[non_root]})


def _rebatch_by_group(batches: Batches) -> Iterator[np.ndarray]:
    """Yield sorted batches as matrices, splitting only at group boundaries."""
    pending = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack(
            [pending, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        last_group_start = np.flatnonzero(_is_group_start(rows)).max(initial=0)
        yield rows[:last_group_start]
        pending = rows[last_group_start:]
    yield pending


def _is_group_start(rows: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return is_start


def _find_close_pairs(
    group_ids: np.ndarray,
    bucket_keys: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each group's pairs within ``max_distance``, in bounded batches."""
    num_rows = len(fingerprints)
    unsigned = fingerprints.astype("<u8")
    in_band = bucket_keys[:, None] >> (BAND_SHIFT + np.arange(FINGERPRINT_BYTES)) & 1
    rows, positions = np.nonzero(in_band == 0)
    keys_per_row = len(rows) // num_rows
    byte_values = unsigned.view(np.uint8).reshape(num_rows, FINGERPRINT_BYTES)[
        rows, positions
    ]
    keys = (group_ids[rows] * FINGERPRINT_BYTES + positions) << 8 | byte_values

    order = np.argsort(keys, kind="stable")
    postings, ranks = rows[order], np.argsort(order)
    candidate_counts = np.searchsorted(keys[order], keys, "right") - ranks - 1
    for batch in slice_by_weight(
        candidate_counts.reshape(num_rows, keys_per_row).sum(axis=1),
        MAX_COMPARISONS_PER_BATCH,
    ):
        key_slice = slice(batch.start * keys_per_row, batch.stop * keys_per_row)
        candidates = postings[
            concat_ranges(ranks[key_slice] + 1, candidate_counts[key_slice])
        ]
        pair_codes = (
            np.repeat(rows[key_slice], candidate_counts[key_slice]) * num_rows
            + candidates
        )
        pairs, match_counts = np.unique(pair_codes, return_counts=True)
        left, right = np.divmod(
            pairs[match_counts >= keys_per_row - max_distance], num_rows
        )
        is_close = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
        yield left[is_close], right[is_close]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` with ``right`` and return the smallest node in each node's component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
