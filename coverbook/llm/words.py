"""Split batches of texts into words, so that expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverbook.llm.arrays import (
    HASH_MULTIPLIER,
    flatten,
    to_int_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
    sum_segments,
    to_numpy,
)

# Size limit for the words and token ids a worker caches across batches: about a million words.
REMEMBERED_BYTES = 40 << 20


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean membership table indexed by byte value."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = byte_set(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``distinct[codes[i]]`` and spans bytes ``starts[i]:ends[i]`` of the concatenated
    texts. Text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: np.ndarray = WHITESPACE) -> "Words":
        """Split texts into maximal runs of non-separator bytes."""
        data, text_offsets = flatten(texts)
        in_word = ~separators[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls._of(data[in_word], starts, ends, text_offsets)

    @classmethod
    def cut(
        cls, texts: pa.Array, places: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Split before each offset that ``places`` finds in the concatenated texts, keeping all bytes."""
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[places(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls._of(data, boundaries[:-1], boundaries[1:], text_offsets)

    @classmethod
    def _of(cls, word_bytes, starts, ends, text_offsets) -> "Words":
        encoded = to_string_array(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), starts, ends, offsets
        )

    def letters(self) -> pa.Array:
        """Lowercase each distinct word, keeping only letters and their combining marks."""
        return pc.replace_substring_regex(
            pc.utf8_lower(self.distinct), r"^\PL+|[^\pL\pM]+", ""
        )


class WordEncoder:
    """Converts texts to token ids word by word, encoding only words that aren't cached."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        # The empty string never occurs as a word, so it serves as the sentinel for cache misses.
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def encode(self, words: Words) -> pa.ListArray:
        """Return the token ids of each text."""
        ids_by_word = self._ids_of(words.distinct).take(words.codes)
        return to_int_list_array(
            ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[words.offsets]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        hashes = word_hashes(distinct_words)
        order = np.argsort(hashes)
        sorted_words = distinct_words.take(order)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices = self._places[slots]
        is_new = to_numpy(pc.not_equal(self._words.take(cache_indices), sorted_words))
        new_words = sorted_words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))

        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._hashes = np.insert(self._hashes, slots[is_new], hashes[order][is_new])
        self._places = np.insert(self._places, slots[is_new], cache_indices[is_new])
        ids = self._ids.take(cache_indices[np.argsort(order)])
        self._forget_if_full()
        return ids

    def _forget_if_full(self) -> None:
        """Evict the newest entries from a full cache, since frequent words tend to appear early."""
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            new_size = len(self._words) // 2
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
            self._hashes = self._hashes[self._places < new_size]
            self._places = self._places[self._places < new_size]


def word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each word's bytes."""
    data, offsets = flatten(words)
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(initial=0), HASH_MULTIPLIER))
    return sum_segments(
        data * powers[concat_ranges(np.zeros_like(lengths), lengths)],
        offsets,
        np.uint64,
    )
