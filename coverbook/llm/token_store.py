"""ORC storage for token ids, sorted by document id.

ORC stores the ids with integer run-length encoding, in stripes that tasks can read independently.
Row indexes and Bloom filters on ``doc_id`` let selective reads skip irrelevant files, stripes
and row groups.
"""

import json
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from coverbook.llm.arrays import (
    flatten,
    to_int_list_array,
    lengths_to_offsets,
    to_string_array,
)
from coverbook.llm.columns import (
    Batches,
    apply_batched,
    map_batches,
    slices,
    sanitize_text,
)
from coverbook.llm.vocabularies import read_vocabulary
from coverbook.llm.words import WordEncoder, Words, byte_set

STRIPE_BYTES = 16 << 20
ROW_INDEX_STRIDE = 1000
BLOOM_FILTER_FPP = 0.01

_TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTS_SCHEMA = "part int, first_token long"

# Control characters, space, and the UTF-8 lead bytes of non-ASCII whitespace.
_MAYBE_WHITESPACE = byte_set(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_SPACE = ord(" ")
_PUNCTUATION = byte_set(string.punctuation.encode())
_LETTER = byte_set(string.ascii_letters.encode())

# Concatenate up to this many words per tokenizer input to amortize the per-input overhead.
_WORDS_PER_CALL = 64


@dataclass(frozen=True)
class TokenStore:
    """A directory of ``tokens`` ORC files, plus a ``parts`` offset index that is written last."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        id_col: str = "doc_id",
        text_col: str = "text",
        stripe_bytes: int = STRIPE_BYTES,
    ) -> None:
        """Tokenize each text, append ``eos_id``, and write in ascending integer document id order.

        Null or empty texts produce only ``eos_id``, and special token strings are encoded as plain
        text. Null ids sort first. Rows with duplicate ids are all stored, ordered by text hash.
        Other columns are ignored. Empty input produces an empty store.
        """
        tokenizer_json = read_vocabulary(tokenizer_file).decode()
        broadcast_encoder = self.spark.sparkContext.broadcast(
            TextEncoder(tokenizer_json)
        )
        texts_df = docs.select(col(id_col).cast("long"), sanitize_text(text_col)).toDF(
            "doc_id", "text"
        )
        keyed_df = texts_df.withColumn("tie", xxhash64("text"))
        # Sort before encoding, since texts are smaller to shuffle than their token ids.
        sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        partitioned_df = sorted_df.select(
            "doc_id", spark_partition_id().alias("part"), "text"
        )
        tokens_df = map_batches(
            partitioned_df,
            lambda batches: _encode_batches(batches, broadcast_encoder.value, eos_id),
            _TOKENS_SCHEMA,
        )
        orc_options = {
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
            "orc.row.index.stride": ROW_INDEX_STRIDE,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": BLOOM_FILTER_FPP,
        }
        tokens_df.write.options(**orc_options).orc(
            f"{self.path}/tokens", compression="zstd"
        )

        part_sizes_df = (
            self._tokens().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        first_token = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes_df.select("part", first_token.alias("first_token")).write.orc(
            f"{self.path}/parts"
        )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered by ``doc_ids``.

        ``start`` is the document's global token offset. The read requires no shuffle.
        """
        tokens_df = self._tokens()
        if doc_ids is not None:
            tokens_df = tokens_df.where(col("doc_id").isin(list(doc_ids)))
        # Safe to broadcast: one row per shuffle partition of the write, regardless of data size.
        parts_df = broadcast(
            self.spark.read.schema(_PARTS_SCHEMA).orc(f"{self.path}/parts")
        )
        start = (col("first_token") + col("offset")).alias("start")
        return tokens_df.join(parts_df, "part").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(f"{self.path}/tokens")


def ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of a non-null id array, encoded as little-endian uint32 values."""

    def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets
        checksums = [
            zlib.crc32(values[start:end])
            for start, end in pairwise(offsets.to_pylist())
        ]
        return pa.array(checksums, pa.int64())

    return apply_batched(compute_checksums, ids, "long")


class TextEncoder:
    """Encodes text with a ``tokenizers`` tokenizer loaded from a JSON string.

    A plain byte-level tokenizer always has a token boundary at a space before a visible character,
    at punctuation after a letter, and around an isolated newline. For such tokenizers, texts are
    pre-split at these boundaries so that each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = None
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._by_word = WordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without special tokens."""
        if self._by_word is None:
            return self._encode_whole(texts)
        return self._by_word.encode(Words.cut(texts, _find_token_starts))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        # Set here because this flag is lost when the tokenizer is serialized to a worker.
        self._tokenizer.encode_special_tokens = True
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_int_list_array(ids, lengths_to_offsets(list(map(len, encodings))))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten(words)
        is_text_start = ~np.isin(offsets, _find_word_starts(data), kind="table")
        is_text_start[::_WORDS_PER_CALL] = True
        is_text_start[:-1] |= np.diff(offsets) == 1
        ids = self._encode_whole(
            to_string_array(data, offsets[is_text_start])
        ).values.to_numpy()
        return to_int_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    return spaces[~_MAYBE_WHITESPACE[data[spaces + 1]]]


def _find_token_starts(data: np.ndarray) -> np.ndarray:
    punctuation = np.flatnonzero(_PUNCTUATION[data[1:]]) + 1
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    isolated_newlines = newlines[
        (_PUNCTUATION | _LETTER)[data[newlines - 1]]
        & ~_MAYBE_WHITESPACE[data[newlines + 1]]
    ]
    return np.concatenate(
        [
            _find_word_starts(data),
            punctuation[_LETTER[data[punctuation - 1]]],
            isolated_newlines,
            isolated_newlines + 1,
        ]
    )


def _encode_batches(batches: Batches, encoder: TextEncoder, eos_id: int) -> Batches:
    tokens_written = 0
    for batch in batches:
        for row_slice in slices(batch["text"]):
            docs = batch[row_slice]
            encoded = encoder.encode(docs["text"])
            encoded_offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), encoded_offsets[1:], eos_id)
            offsets = encoded_offsets + np.arange(len(encoded_offsets))
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "part": docs["part"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_int_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)
