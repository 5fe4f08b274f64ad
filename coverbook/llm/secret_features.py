"""Token features for the secret tagger: word shape, neighbouring tokens and document context."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverbook.llm.arrays import flatten, owners, sum_segments, to_numpy
from coverbook.llm.words import Words, byte_set

# Keywords that signal a credential or a likely false positive, plus common API key prefixes.
CUE_WORDS = (
    "password passwd pwd pass passphrase secret token key apikey api auth authorization bearer "
    "basic credential credentials access private client session is begin end "
    "commit id uuid request order version checksum sha256 user name host port http https com "
    "ghp gho glpat xoxb xoxp sk live npm hf"
).split()

# Delimiters with their own feature code; all others share code 0.
DELIMITERS = b" \n\"'=:_-./+@,"

_LOWER, _UPPER, _DIGIT = (
    byte_set(chars.encode())
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
)
_NON_ASCII = byte_set(bytes(range(0x80, 0x100)))
_HEX = byte_set(string.hexdigits.encode())
_VOWEL = byte_set(b"aeiouAEIOU")
_DELIMITER_CODES = np.array(
    [DELIMITERS.find(value) + 1 for value in range(256)], np.int16
)

_LENGTH_BINS = (2, 3, 4, 6, 8, 12, 16, 20, 28, 40)
_CASE_CHANGE_BINS = (1, 2, 3, 5, 8, 13)
_VOWEL_BINS = (0.1, 0.2, 0.3)
_DENSITY_BINS = (1e-9, 0.02, 0.2)

# An alphabet is a bitmask of five character classes; see ``_shape_features``.
_NUM_ALPHABETS = 1 << 5
_NUM_SHAPES = _NUM_ALPHABETS * (len(_LENGTH_BINS) + 1)
_NUM_CASE_VOWEL_CODES = (len(_CASE_CHANGE_BINS) + 1) * (len(_VOWEL_BINS) + 1)
_NUM_GAP_CODES = 2 * (len(DELIMITERS) + 1) ** 2


def tokenize(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters."""
    return Words.split(texts, ~(_LOWER | _UPPER | _DIGIT | _NON_ASCII))


def extract_token_features(
    texts: pa.Array, tokens: Words
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the cardinality and per-token values of each categorical feature."""
    text_indices = owners(tokens.offsets)
    tokens_before = np.arange(len(text_indices)) - tokens.offsets[text_indices]
    tokens_after = np.diff(tokens.offsets)[text_indices] - 1 - tokens_before

    def shift(values: np.ndarray, distance: int) -> np.ndarray:
        in_bounds = (
            tokens_after >= distance if distance > 0 else tokens_before >= -distance
        )
        return np.roll(values, -distance) * in_bounds

    def bin_density(mask: np.ndarray) -> np.ndarray:
        densities = sum_segments(mask, tokens.offsets) / np.maximum(
            np.diff(tokens.offsets), 1
        )
        return np.digitize(densities, _DENSITY_BINS)[text_indices]

    shape, case_vowel, has_digit = (
        values[tokens.codes] for values in _shape_features(tokens.distinct)
    )
    cue_indices = pc.index_in(
        pc.ascii_lower(tokens.distinct), pa.array(CUE_WORDS, pa.large_string())
    )
    cue = (to_numpy(cue_indices.fill_null(-1)) + 1)[tokens.codes]
    gap, is_assignment = _gap_features(flatten(texts)[0], tokens, tokens_before == 0)

    yield _NUM_CASE_VOWEL_CODES, case_vowel
    yield from ((_NUM_SHAPES, shift(shape, distance)) for distance in (-1, 0, 1))
    yield from (
        (len(CUE_WORDS) + 1, shift(cue, distance)) for distance in (-2, -1, 0, 1)
    )
    yield from ((_NUM_GAP_CODES, shift(gap, distance)) for distance in (0, 1))
    yield 2 * (len(CUE_WORDS) + 1), 2 * shift(cue, -1) + is_assignment
    yield from (
        (len(_DENSITY_BINS) + 1, bin_density(mask))
        for mask in (is_assignment, has_digit)
    )


def _shape_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's alphabet/length code, case-change/vowel-ratio code and has-digit flag."""
    data, offsets = flatten(words)
    lengths = np.diff(offsets)
    char_classes = (
        _LOWER + 2 * _UPPER + 4 * _DIGIT + 8 * _NON_ASCII + 16 * ~_HEX
    ).astype(np.uint8)[data]
    alphabet = np.bitwise_or.reduceat(char_classes, offsets[:-1]).astype(np.int16)
    shape = alphabet + _NUM_ALPHABETS * np.digitize(lengths, _LENGTH_BINS).astype(
        np.int16
    )

    upper_digit_bits = char_classes & 6
    case_changes = upper_digit_bits != np.roll(upper_digit_bits, 1)
    case_changes[offsets[:-1]] = False
    vowel_bins = np.digitize(sum_segments(_VOWEL[data], offsets) / lengths, _VOWEL_BINS)
    case_vowel = (
        np.digitize(sum_segments(case_changes, offsets), _CASE_CHANGE_BINS)
        * (len(_VOWEL_BINS) + 1)
        + vowel_bins
    )
    return shape, case_vowel, alphabet & 4 > 0


def _gap_features(
    data: np.ndarray, tokens: Words, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the gap before each token by its first and last delimiter, and flag assignments."""
    gap_starts = np.where(is_first, tokens.starts, np.roll(tokens.ends, 1))
    operator_offsets = np.flatnonzero((data == ord("=")) | (data == ord(":")))
    is_assignment = np.zeros(len(gap_starts) + 1, bool)
    is_assignment[np.searchsorted(tokens.starts, operator_offsets)] = True
    is_assignment = is_assignment[:-1] & ~is_first
    delimiter_pairs = (
        _DELIMITER_CODES[data[gap_starts]] * (len(DELIMITERS) + 1)
        + _DELIMITER_CODES[data[tokens.starts - 1]]
    )
    return (2 * delimiter_pairs + is_assignment) * ~is_first, is_assignment
