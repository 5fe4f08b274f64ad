"""Segment words into vocabulary pieces with a vectorised Viterbi algorithm in numpy.

Words of equal length are processed together as a matrix. Their substring hashes are looked up in a
sorted index of the pieces, and each position stores a backpointer for the best-scoring path that
ends there.

A unigram model scores each piece. A byte-pair encoding (BPE) model ranks merges instead, and
summing ranks would give different ids from those used in training. However, a sequence is a valid
BPE encoding if and only if every adjacent pair is the encoding of its own text (Berglund and van
der Merwe, 2023). BPE transitions therefore score 0 or -inf depending on the previous piece, which
leaves exactly one valid path.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from coverbook.llm.arrays import HASH_MULTIPLIER, lookup_sorted

NO_PIECE = -1

# Maximum size of the character matrix (words x word length) per batch.
MAX_CELLS_PER_BATCH = 1 << 17

_EMPTY_HASH = 1
_PAIR_CACHE_BITS = 20


class PieceLattice:
    """Viterbi segmenter for a vocabulary, given piece ``ids``, ``scores`` by id and ``unk_id``."""

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, unk_id: int, is_bpe: bool
    ):
        self._merges = _MergeRule(ids, scores) if is_bpe else None
        self._scores = np.append(np.zeros(len(scores)) if is_bpe else scores, -np.inf)
        self._keys = _PiecePrefixIndex(self._merges.reachable if is_bpe else ids)
        self._unknown = unk_id

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece that ends at each code point, or -1 if none does."""
        piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
        for positions in _batch_by_word_length(offsets):
            piece_ids[positions] = self._best_paths(code_points[positions])
        return piece_ids

    def _best_paths(self, characters: np.ndarray) -> np.ndarray:
        """Segment a matrix of code points with one row per position and one column per word."""
        length, n_words = characters.shape
        lattice = self._keys.find(characters)
        word_idx = np.arange(n_words)
        lattice[:, -1][lattice[:, -1] == NO_PIECE] = self._unknown

        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self._unknown, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int32)
        for end in range(1, length + 1):
            pieces = lattice[end - 1, -end:]
            start = end - len(pieces)
            path_scores = best_scores[start:end] + self._scores[pieces]
            if self._merges:
                valid = path_scores > -np.inf
                path_scores[valid] = self._merges.step_scores(
                    last_piece[start:end][valid], pieces[valid]
                )
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )
            backpointers[end] = start + best_idx

        piece_ids = np.full((length, n_words), NO_PIECE, np.int32)
        positions = np.full(n_words, length)
        while len(word_idx):
            piece_ids[positions - 1, word_idx] = last_piece[positions, word_idx]
            positions = backpointers[positions, word_idx]
            word_idx = word_idx[positions > 0]
            positions = positions[positions > 0]
        return piece_ids


def _batch_by_word_length(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield size-limited matrices of character positions for words of equal length."""
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        starts = offsets[:-1][lengths == length]
        batch_size = max(1, MAX_CELLS_PER_BATCH // length)
        for i in range(0, len(starts), batch_size):
            yield np.arange(length)[:, None] + starts[i : i + batch_size]


class _PiecePrefixIndex:
    """Sorted hash index of all pieces. Includes their prefixes so that lookups can stop early."""

    def __init__(self, ids: Mapping[str, int]):
        hashes = {"": _EMPTY_HASH}
        for piece in ids:
            for i, character in enumerate(piece):
                prefix_hash = (hashes[piece[:i]] + ord(character)) * int(
                    HASH_MULTIPLIER
                )
                hashes[piece[: i + 1]] = prefix_hash % (1 << 64)
        prefixes = sorted(filter(None, hashes), key=hashes.get)
        self._hashes = np.array([hashes[prefix] for prefix in prefixes], np.uint64)
        self._ids = np.array(
            [ids.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
        )
        self._last = np.array([ord(prefix[-1]) for prefix in prefixes], np.uint32)

    def find(self, characters: np.ndarray) -> np.ndarray:
        """Return matching piece ids indexed by end position, length (longest first) and word."""
        flat = characters.ravel()
        n_words = characters.shape[1]
        positions = np.arange(len(flat))
        hashes = np.full(len(flat), _EMPTY_HASH, np.uint64)
        layers = []
        while len(positions):
            hashes = (hashes + flat[positions]) * HASH_MULTIPLIER
            slots = lookup_sorted(self._hashes, hashes)
            # Equal hashes and last characters imply equal prefixes, which rules out false matches.
            found = (slots >= 0) & (self._last[slots] == flat[positions])
            layers.append(np.full(len(flat), NO_PIECE, np.int32))
            layers[-1][positions[found]] = self._ids[slots[found]]
            active = found & (positions + n_words < len(flat))
            positions = positions[active] + n_words
            hashes = hashes[active]
        return np.stack(
            [layer.reshape(characters.shape) for layer in reversed(layers)], axis=1
        )


class _MergeRule:
    """Checks which pieces can be adjacent in a BPE encoding.

    Each piece has a merge history: the scores of the merges that build it, and its first and last
    symbol before each merge. Two pieces can be adjacent if, when their histories are replayed
    together, the merge across their boundary is never the best candidate.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        max_steps = max(map(len, ids))
        self._upcoming = np.full((self._size, max_steps), -np.inf, np.float32)
        self._first = np.repeat(
            np.arange(self._size, dtype=np.int32)[:, None], max_steps, axis=1
        )
        self._last = self._first.copy()
        self.reachable, merges = {}, {}
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            for step, (score, symbols) in enumerate(_trace_merges(piece, piece_scores)):
                self._upcoming[piece_id, step] = score
                self._first[piece_id, step] = ids[symbols[0]]
                self._last[piece_id, step] = ids[symbols[-1]]
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._size + ids[piece[split:]]] = (
                        piece_scores[piece]
                    )
        self._joins = np.array(sorted(merges), np.int64)
        self._join_scores = np.array(
            [*map(merges.get, sorted(merges)), -np.inf], np.float32
        )
        self._judged = self._verdicts = None

    def step_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where ``right`` may follow ``left``, otherwise -inf. Recent pairs are cached."""
        if self._judged is None:
            self._judged = np.full(1 << _PAIR_CACHE_BITS, -1)
            self._verdicts = np.zeros(1 << _PAIR_CACHE_BITS, np.float32)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = pair_keys.view(np.uint64) * HASH_MULTIPLIER >> (64 - _PAIR_CACHE_BITS)
        scores = self._verdicts[slots]
        is_miss = self._judged[slots] != pair_keys
        if is_miss.any():
            scores[is_miss] = np.where(
                self._stay_apart(left[is_miss], right[is_miss]), 0, -np.inf
            )
            miss_slots, first = np.unique(slots[is_miss], return_index=True)
            self._judged[miss_slots], self._verdicts[miss_slots] = (
                pair_keys[is_miss][first],
                scores[is_miss][first],
            )
        return scores

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_steps = self._upcoming.shape[1]
        next_scores = self._upcoming.ravel()
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = left.astype(np.int64) * max_steps
        right = right.astype(np.int64) * max_steps
        while len(pair_idx):
            boundary_keys = self._last.take(left).astype(
                np.int64
            ) * self._size + self._first.take(right)
            boundary_scores = self._join_scores[
                lookup_sorted(self._joins, boundary_keys)
            ]
            left_scores = next_scores[left]
            right_scores = next_scores[right]
            # Break ties in favour of the leftmost merge.
            merged = (boundary_scores > left_scores) & (boundary_scores >= right_scores)
            is_valid[pair_idx[merged]] = False
            active = ~merged & (np.maximum(left_scores, right_scores) > -np.inf)
            advance_left = left_scores >= right_scores
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
            pair_idx = pair_idx[active]
        return is_valid


def _trace_merges(
    piece: str, piece_scores: Mapping[str, float]
) -> Iterator[tuple[float, list[str]]]:
    """Yield the next merge's score and the current symbols at each BPE step for a piece."""
    symbols = list(piece)
    while True:
        merge_scores = [
            piece_scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(merge_scores, default=-np.inf)
        yield best_score, symbols
        if best_score == -np.inf:
            return
        i = merge_scores.index(best_score)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
