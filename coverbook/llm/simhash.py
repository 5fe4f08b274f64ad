"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from coverbook.llm.byte_index import find_spanning_edges
from coverbook.llm.columns import (
    apply_batched,
    row_key,
    temp_column_name,
    sanitize_text,
)
from coverbook.operators.graph import connected_components
from coverbook.operators.skew import skew_join
from coverbook.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts without words hash to 0.
    """
    return apply_batched(
        partial(_compute_fingerprints, width=shingle_words),
        sanitize_text(text_col),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Transitively group documents with fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with the id, ``fingerprint`` and ``component_id`` (the group's
    smallest id). Other columns are ignored. Null texts and texts without words form one group.
    Duplicate rows get the same result. ``component_id`` is null only if all the group's ids are.
    """
    fingerprints_df = docs.select(
        col(id_col).alias("id"), fingerprint(text_col, shingle_words)
    )
    members_df = materialize(
        _with_groups(fingerprints_df.toDF("id", "fingerprint"), max_distance)
    )
    component_ids_df = materialize(
        members_df.groupBy("group").agg(F.min("id").alias("component_id"))
    )
    labelled_df = skew_join(members_df, component_ids_df, "group", spread_by="id")
    return labelled_df.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group, as defined by ``find_near_duplicate_groups``.

    The row with the smallest id is kept (nulls last), with ties broken by a hash of the text.
    """
    key = row_key(id_col, text_col)
    sort_key = struct(col(id_col).isNull(), col(id_col).alias("id"), key.alias("key"))
    fingerprints_df = docs.select(sort_key, fingerprint(text_col, shingle_words)).toDF(
        "id", "fingerprint"
    )
    key_col = temp_column_name()
    groups = _with_groups(fingerprints_df, max_distance).groupBy("group")
    canonical_keys_df = groups.agg(F.min("id")["key"].alias(key_col)).select(key_col)
    deduplicated_df = docs.withColumn(key_col, key).dropDuplicates([key_col])
    return deduplicated_df.join(canonical_keys_df, key_col, "left_semi").drop(key_col)


def _with_groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, a representative fingerprint. Only distinct fingerprints are searched."""
    fingerprints_df = materialize(fingerprints_df)
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    labels_df = materialize(
        connected_components(find_spanning_edges(distinct_df, max_distance))
    )
    labels_df = labels_df.toDF("fingerprint", "group")
    labelled_df = skew_join(
        fingerprints_df, labels_df, "fingerprint", "left", spread_by="id"
    )
    return labelled_df.withColumn("group", coalesce("group", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(*(words[start:] for start in range(min(width, len(words)))))
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8)
        bits = np.unpackbits(hash_bytes, bitorder="little").reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
