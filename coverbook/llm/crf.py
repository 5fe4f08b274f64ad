"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Tokens have one categorical value per feature. Computation is vectorized across sequences: time
step ``t`` processes the ``t``-th token of every sequence that is long enough.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from coverbook.llm.arrays import lengths_to_offsets, owners, concat_ranges

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)

EPOCHS = 6
BATCH_SIZE = 128
LEARNING_RATE = 0.3
L2_PENALTY = 0.01

# OUTSIDE -> INSIDE is an invalid BIO transition. The start of a sequence counts as OUTSIDE.
_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class ChainModel:
    """A CRF with per-feature ``weights`` by (value, tag) and ``transitions`` by (tag, next tag)."""

    weights: Sequence[np.ndarray]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        cardinalities: Sequence[int],
        tags: np.ndarray,
        offsets: np.ndarray,
    ) -> "ChainModel":
        """Maximise the likelihood of the tags with AdaGrad. ``features`` has a row per feature."""
        model = cls(
            [np.zeros((size, len(TAGS))) for size in cardinalities],
            np.zeros((len(TAGS),) * 2),
        )
        parameters = [*model.weights, model.transitions]
        squared_grad_sums = [np.full_like(param, 1e-2) for param in parameters]
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        for _ in range(EPOCHS):
            order = rng.permutation(np.flatnonzero(lengths))
            for start in range(0, len(order), BATCH_SIZE):
                batch = order[start : start + BATCH_SIZE]
                indices = concat_ranges(offsets[batch], lengths[batch])
                grads = model.gradient(
                    features[:, indices],
                    tags[indices],
                    lengths_to_offsets(lengths[batch]),
                )
                for param, grad, squared_grad_sum in zip(
                    parameters, grads, squared_grad_sums
                ):
                    grad -= L2_PENALTY * param
                    squared_grad_sum += grad**2
                    param += LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        return model

    def decode(self, features: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely tags by Viterbi decoding. Ties go to ``OUTSIDE``."""
        token_order, steps = _pack_sequences(offsets)
        scores = self._emissions(features)[token_order]
        transitions = self._moves()
        backpointers = np.zeros(scores.shape, np.int8)
        scores[steps[0]] += transitions[OUTSIDE]
        for prev_step, step in pairwise(steps):
            path_scores = (
                scores[prev_step][: step.stop - step.start, :, None] + transitions
            )
            backpointers[step] = path_scores.argmax(axis=1)
            scores[step] += path_scores.max(axis=1)

        best_tags = scores.argmax(axis=1)
        rows = np.arange(len(scores))
        for step, prev_step in pairwise(reversed(steps)):
            best_tags[prev_step][: step.stop - step.start] = backpointers[
                rows[step], best_tags[step]
            ]
        tags = np.empty_like(best_tags)
        tags[token_order] = best_tags
        return tags

    def gradient(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the log-likelihood gradients for each weight matrix, then for the transitions."""
        token_order, steps = _pack_sequences(offsets)
        marginals, expected_transitions = self._expectations(
            self._emissions(features)[token_order], steps
        )
        residuals = np.eye(len(TAGS))[tags[token_order]] - marginals
        weight_grads = [
            np.column_stack(
                [np.bincount(values, column, len(weights)) for column in residuals.T]
            )
            for values, weights in zip(features[:, token_order], self.weights)
        ]
        prev_tags = np.roll(tags, 1)
        prev_tags[token_order[steps[0]]] = OUTSIDE
        observed_transitions = np.zeros_like(self.transitions)
        np.add.at(observed_transitions, (prev_tags, tags), 1)
        return [*weight_grads, observed_transitions - expected_transitions]

    def _expectations(
        self, emissions: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, ...]:
        """Compute per-token tag marginals and expected transition counts by forward-backward."""
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        transitions = np.exp(self._moves())
        forward = np.empty_like(potentials)
        prev_forward = [np.eye(len(TAGS))[np.full(steps[0].stop, OUTSIDE)]]
        for step in steps:
            prev_forward[-1] = prev_forward[-1][: step.stop - step.start]
            incoming = prev_forward[-1] @ transitions
            potentials[step] /= (incoming * potentials[step]).sum(axis=1, keepdims=True)
            forward[step] = incoming * potentials[step]
            prev_forward.append(forward[step])

        backward = np.ones_like(potentials)
        expected_transitions = np.zeros_like(transitions)
        for t, step in reversed(list(enumerate(steps))):
            weighted_backward = potentials[step] * backward[step]
            expected_transitions += prev_forward[t].T @ weighted_backward * transitions
            if t:
                backward[steps[t - 1]][: len(weighted_backward)] = (
                    weighted_backward @ transitions.T
                )
        return forward * backward, expected_transitions

    def _emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        total = 0
        for values, weights in zip(features, self.weights, strict=True):
            total += weights.take(values, axis=0)
        return total

    def _moves(self) -> np.ndarray:
        transitions = self.transitions.copy()
        transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
        return transitions


def tags_to_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last token of each tagged span."""
    next_is_inside = np.append(tags[1:], OUTSIDE)[: len(tags)] == INSIDE
    return np.flatnonzero(tags == BEGIN), np.flatnonzero(
        (tags != OUTSIDE) & ~next_is_inside
    )


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices in time-major order, longest sequence first, and a slice per step."""
    sequence_ids = owners(offsets)
    step = np.arange(offsets[-1]) - offsets[sequence_ids]
    rank = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
    step_offsets = lengths_to_offsets(np.bincount(step, minlength=1))
    token_order = np.empty(len(step), np.int64)
    token_order[step_offsets[step] + rank[sequence_ids]] = np.arange(len(step))
    return token_order, [
        slice(start, stop) for start, stop in pairwise(step_offsets.tolist())
    ]
