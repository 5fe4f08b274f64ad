"""Find all string pairs within edit distance two, without an all-pairs comparison.

Split the shorter string of a pair into segments. Two edits affect at most two of them, so the
others also occur in the longer string, at the same position or at a known offset. A *signature*
is the hash of a string with two segments omitted. Strings are compared only if they share a
signature, which every matching pair does. This extends the partition filter of Pass-Join (Li,
Deng, Wang and Feng, VLDB 2011) from three segments to any number.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from coverbook.operators.skew import skew_join, get_shuffle_partitions
from coverbook.sources.scratch import materialize

MAX_EDITS = 2

# More segments give more signatures but fewer false positives, which pays off in large blocks.
COARSE_SEGMENTS = 3
FINE_SEGMENTS = 10
SKEWED_BLOCK_THRESHOLD = 200

# Ids with the same text are split into tiles of about this size to parallelize pair generation.
IDS_PER_TILE = 128

# The length changes that two edits cause in the first and second omitted segments. No other case
# is needed: (-1, 1) is symmetric to (1, -1), and a segment containing both insertions can be
# omitted together with an adjacent segment.
_SEGMENT_SHIFTS = ((0, 0), (1, -1), (1, 0), (0, 1), (1, 1))


def find_similar_pairs(
    df: DataFrame, id_col: str, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Find all row pairs with equal ``block`` columns and texts within ``MAX_EDITS`` edits.

    Returns ``id_a``, ``id_b`` and their edit ``distance``, with ``id_a < id_b``. Texts are
    deduplicated within each block before comparison.
    """
    blocking_key = to_json(struct(*block))
    records = materialize(
        _filter_multi_row_blocks(df.select(blocking_key, text_col, id_col))
    )
    # Spark's size estimates miss the fan-out from generating signatures. Without an explicit
    # repartition it would generate them in a few tasks and then broadcast them.
    distinct_texts = (
        records.drop("id")
        .repartition(get_shuffle_partitions(df), "block", "text")
        .distinct()
    )
    exact_matches = distinct_texts.selectExpr(
        "block", "text", "text AS other", "0 AS distance"
    )
    matches = exact_matches.unionByName(_find_similar_texts(distinct_texts))
    return _expand_to_id_pairs(matches, records)


def _expand_to_id_pairs(matches: DataFrame, records: DataFrame) -> DataFrame:
    """Expand text matches into id pairs, one pair of tiles at a time."""

    def build_text_key(text_col: str) -> Column:
        return concat_ws(":", "block", text_col)

    keyed_ids = records.select(build_text_key("text").alias("spelling"), "id")
    tile_counts = keyed_ids.groupBy("spelling").agg(
        ceil(count("*") / IDS_PER_TILE).alias("tiles")
    )
    multi_tile_keys = materialize(tile_counts.where("tiles > 1"))
    num_tiles = coalesce("tiles", lit(1))
    tiles = (
        skew_join(keyed_ids, multi_tile_keys, "spelling", "left", spread_by="id")
        .groupBy("spelling", pmod(xxhash64("id"), num_tiles).alias("tile"))
        .agg(collect_list("id").alias("ids"))
    )

    def join_tiles(df: DataFrame, text_col: str) -> DataFrame:
        with_counts = df.withColumn("spelling", build_text_key(text_col)).join(
            multi_tile_keys, "spelling", "left"
        )
        exploded = with_counts.withColumn(
            "tile", explode(sequence(lit(0), num_tiles - 1))
        )
        joined = exploded.join(tiles, ["spelling", "tile"]).drop("spelling", "tiles")
        return joined.withColumnsRenamed(
            {"tile": f"{text_col}_tile", "ids": f"{text_col}_ids"}
        )

    partition_cols = ["block", "text", "other", "text_tile", "other_tile"]
    texts_differ = col("distance") > 0
    tile_pairs = join_tiles(join_tiles(matches, "text"), "other")
    tile_pairs = tile_pairs.where(
        texts_differ | (col("text_tile") <= col("other_tile"))
    )
    pairs = tile_pairs.repartition(
        get_shuffle_partitions(tile_pairs), *partition_cols
    ).withColumn("a", explode("text_ids"))
    is_canonical = (
        texts_differ | (col("text_tile") < col("other_tile")) | (col("a") < col("b"))
    )
    unique_pairs = pairs.withColumn("b", explode("other_ids")).where(is_canonical)
    return unique_pairs.selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "distance"
    )


def _filter_multi_row_blocks(df: DataFrame) -> DataFrame:
    """Drop single-row blocks and tag each row with its block's minimum id and segment count."""
    labelled = df.toDF("label", "text", "id")
    block_size = col("size")
    blocks = labelled.groupBy("label").agg(
        F.min("id").alias("block"), count("*").alias("size")
    )
    num_segments = when(block_size > SKEWED_BLOCK_THRESHOLD, FINE_SEGMENTS).otherwise(
        COARSE_SEGMENTS
    )
    records = skew_join(labelled, blocks.where(block_size > 1), "label", spread_by="id")
    return records.select("block", num_segments.alias("segments"), "text", "id")


def _find_similar_texts(distinct_texts: DataFrame) -> DataFrame:
    """Return each block's unique pairs of non-identical texts within ``MAX_EDITS`` edits."""
    shorter = _generate_signatures(distinct_texts, _SEGMENT_SHIFTS[:1])
    longer = _generate_signatures(distinct_texts, _SEGMENT_SHIFTS).withColumnRenamed(
        "text", "other"
    )
    candidates = (
        shorter.hint("merge")
        .join(longer, ["signature", "block"])
        .where("text <> other")
    )
    distance = levenshtein("text", "other", MAX_EDITS)
    return (
        candidates.where(distance > 0)
        .select("block", least("text", "other"), greatest("text", "other"), distance)
        .toDF("block", "text", "other", "distance")
        .distinct()
    )


def _generate_signatures(
    distinct_texts: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate each text's signatures for the given segment length changes from a shorter text."""
    first, second, shift, total_delta = map(col, ("first", "second", "shift", "growth"))
    base_length = length("text") - total_delta

    def get_segment_start(segment: Column) -> Column:
        return (segment * base_length / col("segments")).cast("int")

    def get_substring(start: Column, end: Column, offset: Column) -> Column:
        return substring("text", start + offset + 1, end - start)

    signature = xxhash64(
        first,
        second,
        base_length,
        get_substring(lit(0), get_segment_start(first), lit(0)),
        get_substring(get_segment_start(first + 1), get_segment_start(second), shift),
        get_substring(get_segment_start(second + 1), base_length, total_delta),
    )
    fine = _segment_omissions(FINE_SEGMENTS, length_deltas)
    coarse = _segment_omissions(COARSE_SEGMENTS, length_deltas)
    omissions = when(col("segments") == FINE_SEGMENTS, fine).otherwise(coarse)
    return (
        distinct_texts.select(
            "*", inline(omissions).alias("first", "second", "shift", "growth")
        )
        .where(base_length >= 0)
        .select("block", "text", signature.alias("signature"))
    )


def _segment_omissions(
    num_segments: int, length_deltas: Sequence[tuple[int, int]]
) -> Column:
    """Enumerate the segment pairs to omit, with the offsets of the text between and after them."""
    omissions = {
        # Adjacent segments have no text between them to shift.
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(num_segments), 2)
        for first_delta, second_delta in length_deltas
    }
    return expr(
        f"array({', '.join(f'struct{omission}' for omission in sorted(omissions))})"
    )
