"""Per-document word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coverbook.llm.arrays import (
    flatten,
    owners,
    records,
    sum_segments,
    to_numpy,
    factorize_rows,
)
from coverbook.llm.columns import apply_batched, sanitize_text, expand_struct
from coverbook.llm.words import Words, byte_set

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_letterless_words",
)
SYMBOLS = byte_set(b"#*$%&|<>")
REPEAT_WINDOW = 3


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text. All are 0 for null or empty texts.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a word trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return expand_struct(
        docs, apply_batched(_compute_statistics, sanitize_text(text_col), schema)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.split(texts)
    word_bytes, byte_offsets = flatten(words.distinct)
    lengths = to_numpy(pc.utf8_length(words.distinct))
    has_letter = to_numpy(pc.match_substring_regex(words.distinct, r"\pL"))

    def sum_per_text(per_distinct_word: np.ndarray) -> np.ndarray:
        return sum_segments(per_distinct_word[words.codes], words.offsets)

    return records(
        n_words=np.diff(words.offsets),
        word_chars=sum_per_text(lengths),
        n_symbols=sum_per_text(sum_segments(SYMBOLS[word_bytes], byte_offsets)),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=_count_repeated_words(words),
        n_upper_words=sum_per_text(
            to_numpy(pc.utf8_is_upper(words.distinct)) & (lengths > 1)
        ),
        n_letterless_words=sum_per_text(~has_letter),
    )


def _count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    lines = Words.split(texts, byte_set(b"\n"))
    start_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    text_indices = owners(lines.offsets)[end_word > start_word]
    codes = lines.codes[end_word > start_word]
    _, first_occurrences = np.unique(
        factorize_rows(text_indices, codes), return_index=True
    )
    return np.bincount(np.delete(text_indices, first_occurrences), minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices = owners(words.offsets)
    max_offset = REPEAT_WINDOW - 1
    ngram_starts = np.flatnonzero(
        text_indices[:-max_offset] == text_indices[max_offset:]
    )
    word_codes = [words.codes[ngram_starts + offset] for offset in range(REPEAT_WINDOW)]
    ngram_codes = factorize_rows(text_indices[ngram_starts], *word_codes)
    repeated_starts = ngram_starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return sum_segments(is_repeated, words.offsets)
