"""Per-class interpolated Kneser-Ney trigram models with a shared final backoff distribution."""

from dataclasses import dataclass

import numpy as np

from coverbook.llm.arrays import owners, lookup_sorted

ORDER = 3
DISCOUNT = 0.75

# An n-gram is packed into one integer, with as many bits per symbol as the vocabulary needs and
# the last symbol in the lowest bits.
MIN_SYMBOL_BITS = 16
MAX_SYMBOL_BITS = 63 // ORDER

# Padding symbol that precedes the start of each text.
START_SYMBOL = 0


def encode_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Encode the n-gram ending at each symbol of each text. Symbols must be < ``vocab_size``."""
    bits = _symbol_bits(vocab_size)
    positions = np.arange(len(symbols)) + (ORDER - 1) * (owners(offsets) + 1)
    padded = np.full(len(symbols) + (ORDER - 1) * len(offsets), START_SYMBOL, np.int64)
    padded[positions] = symbols
    return sum(padded[positions - lag] << bits * lag for lag in range(ORDER))


@dataclass(frozen=True)
class _Counts:
    """Counts indexed by sorted keys, one row per class. Unseen keys map to a final zero column."""

    keys: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "_Counts":
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        totals = [np.bincount(inverse, row, len(unique_keys) + 1) for row in counts]
        return cls(unique_keys, np.stack(totals))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.table[:, lookup_sorted(self.keys, keys)]


class KneserNey:
    """One model per class (Chen and Goodman, 1998), built from n-gram counts with a row per class.

    Lower orders use continuation counts: the number of distinct symbols preceding an n-gram. Each
    class backs off from its own unigrams to those pooled over all classes, which avoids zero
    probabilities.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, vocab_size: int):
        self._levels = []
        self._bits = _symbol_bits(vocab_size)
        for order in range(ORDER, 0, -1):
            ngrams = _Counts.of(self._last(keys, order), counts)
            keys = ngrams.keys
            counts = ngrams[ngrams.keys]
            contexts = ngrams.keys >> self._bits
            totals = _Counts.of(contexts, counts)
            type_counts = _Counts.of(contexts, counts > 0)
            self._levels.insert(0, (ngrams, totals, type_counts))
            counts = counts > 0
        pooled = ngrams[np.arange(vocab_size)].sum(axis=0) + (
            np.arange(vocab_size) != START_SYMBOL
        )
        self._shared = pooled / pooled.sum()

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return P(last symbol | context) for each n-gram, with one row per class."""
        probs = self._shared[self._last(keys, 1)]
        for order, (ngrams, totals, type_counts) in enumerate(self._levels, 1):
            ngram = self._last(keys, order)
            total = totals[ngram >> self._bits]
            backoff_mass = DISCOUNT * type_counts[ngram >> self._bits]
            smoothed_count = (
                np.maximum(ngrams[ngram] - DISCOUNT, 0) + backoff_mass * probs
            )
            probs = np.where(total > 0, smoothed_count / np.maximum(total, 1), probs)
        return probs

    def _last(self, keys: np.ndarray, order: int) -> np.ndarray:
        return keys & ((1 << self._bits * order) - 1)


def _symbol_bits(vocab_size: int) -> int:
    if vocab_size > 1 << MAX_SYMBOL_BITS:
        raise ValueError(
            f"n-grams tell {1 << MAX_SYMBOL_BITS:,} symbols apart, not {vocab_size:,}"
        )
    return max(MIN_SYMBOL_BITS, (vocab_size - 1).bit_length())
