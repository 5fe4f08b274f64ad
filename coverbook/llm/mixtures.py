"""Fit per-text mixture weights over fixed components, vectorised across texts."""

from dataclasses import dataclass

import numpy as np

from coverbook.llm.arrays import lengths_to_offsets, sum_segments

MAX_ITERATIONS = 50

# A text has converged when none of its mixture weights changes by more than this.
TOLERANCE = 2e-3

# To be added, a component must improve the log-likelihood by a fixed penalty, plus half the log of
# the word count (as in BIC), plus a per-word penalty that allows for model misspecification.
FIXED_PENALTY = 8.0
PENALTY_PER_WORD = 0.05


@dataclass(frozen=True)
class Evidence:
    """Positive word ``likelihoods`` (one row per component) and the word count of each text."""

    likelihoods: np.ndarray
    lengths: np.ndarray

    def of(self, mask: np.ndarray) -> "Evidence":
        """Return the evidence for the texts selected by a boolean mask."""
        likelihoods = self.likelihoods.compress(np.repeat(mask, self.lengths), axis=1)
        return Evidence(likelihoods, self.lengths[mask])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return sum_segments(values, lengths_to_offsets(self.lengths), np.float64)

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            weights.astype(np.float32), self.lengths, axis=1
        )

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        return self.per_text(np.log(self.weighted(weights).sum(axis=0)))


def estimate_mixture_weights(evidence: Evidence, allowed: np.ndarray) -> np.ndarray:
    """Estimate the weights of each text's ``allowed`` components by expectation-maximisation."""
    weights = allowed / allowed.sum(axis=0)
    active = evidence.lengths > 0
    text_idx = np.arange(len(active))
    for _ in range(MAX_ITERATIONS):
        if not active.any():
            break
        if not active.all():
            evidence = evidence.of(active)
            text_idx = text_idx[active]
        posterior = evidence.weighted(weights[:, text_idx])
        posterior /= posterior.sum(axis=0)
        updated = evidence.per_text(posterior) / evidence.lengths
        active = np.abs(updated - weights[:, text_idx]).max(axis=0) > TOLERANCE
        weights[:, text_idx] = updated
    return weights


def select_mixtures(evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture weights and the confidence in its dominant component.

    Greedy forward selection starts with the best single component and adds others in order of
    their weight in the full mixture, while the log-likelihood gain exceeds the penalty. Confidence
    compares the dominant component with the unselected ones. Texts with no words get zero weights.
    """
    single_loglik = evidence.per_text(np.log(evidence.likelihoods))
    components = np.arange(len(single_loglik))[:, None]
    lengths = evidence.lengths
    penalty = FIXED_PENALTY + np.log1p(lengths) / 2 + PENALTY_PER_WORD * lengths
    full_weights = estimate_mixture_weights(
        evidence, np.ones(single_loglik.shape, bool)
    )
    full_loglik = evidence.log_likelihood(full_weights)

    weights = (components == single_loglik.argmax(axis=0)).astype(float)
    best_loglik = single_loglik.max(axis=0)
    active = full_loglik - best_loglik > penalty
    while active.any():
        text_idx = np.flatnonzero(active)
        active_evidence = evidence.of(active)
        selected = weights[:, text_idx] > 0
        candidate = np.where(selected, -1, full_weights[:, text_idx]).argmax(axis=0)
        trial_weights = estimate_mixture_weights(
            active_evidence, selected | (components == candidate)
        )
        trial_loglik = active_evidence.log_likelihood(trial_weights)
        accept = trial_loglik - best_loglik[text_idx] > penalty[text_idx]
        weights[:, text_idx[accept]], best_loglik[text_idx[accept]] = (
            trial_weights[:, accept],
            trial_loglik[accept],
        )
        active[text_idx] = accept & (
            full_loglik[text_idx] - trial_loglik > penalty[text_idx]
        )

    dominant_loglik = np.take_along_axis(
        single_loglik, weights.argmax(axis=0)[None], axis=0
    )
    unselected_odds = np.where(
        weights == 0, np.exp(np.minimum(single_loglik - dominant_loglik, 0)), 0
    )
    return weights * (lengths > 0), 1 / (1 + unselected_odds.sum(axis=0))
