"""Linear-chain conditional random field (CRF) for BIO span tagging (Lafferty, McCallum and Pereira, 2001).

Each sequence is implicitly padded with an ``OUTSIDE`` token at both ends.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np

from clickwake.llm.optimize import minimize, sum_rows_by

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF with emission weights ``weights[tag, feature]`` and transition scores ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        num_features: int,
        penalty: float = 0.3,
        steps: int = 60,
    ) -> Self:
        """Fit the model by maximizing the L2-regularized conditional log-likelihood.

        ``features`` has one row per feature template, and ``lengths`` gives the length of each sequence.
        """
        active_features, compact_features = np.unique(features, return_inverse=True)
        timestep_indices = _get_timestep_indices(np.cumsum(lengths) - lengths, lengths)
        padded_tags = np.insert(
            tags, np.append(0, np.cumsum(lengths[lengths > 0])), OUTSIDE
        )
        observed_transitions = np.bincount(
            padded_tags[:-1] * NUM_TAGS + padded_tags[1:], minlength=NUM_TAGS**2
        ).reshape(NUM_TAGS, NUM_TAGS)
        one_hot_tags = tags[:, None] == np.arange(NUM_TAGS)

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            weights = parameters[:-NUM_TAGS]
            transitions = parameters[-NUM_TAGS:]
            scores = sum(
                weights.take(feature_ids, axis=0) for feature_ids in compact_features
            )
            log_partition, marginals, expected_transitions = _forward_backward(
                scores, transitions, timestep_indices
            )
            loss = (
                log_partition
                - scores[one_hot_tags].sum()
                - np.vdot(observed_transitions, transitions)
            )
            residuals = np.asfortranarray(marginals - one_hot_tags)
            weight_gradient = sum(
                sum_rows_by(feature_ids, residuals, len(active_features))
                for feature_ids in compact_features
            )
            gradient = np.vstack(
                (weight_gradient, expected_transitions - observed_transitions)
            )
            return (
                loss + penalty * np.vdot(parameters, parameters) / 2,
                gradient + penalty * parameters,
            )

        fitted_params = minimize(
            compute_loss_and_gradient,
            np.zeros((len(active_features) + NUM_TAGS, NUM_TAGS)),
            steps,
        )
        weights = np.zeros((NUM_TAGS, num_features), np.float32)
        weights[:, active_features] = (
            fitted_params[:-NUM_TAGS] - fitted_params[:-NUM_TAGS, [OUTSIDE]]
        ).T
        return cls(weights, fitted_params[-NUM_TAGS:])

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the emission score for each token and tag, relative to ``OUTSIDE``."""
        scores = np.zeros((NUM_TAGS, len(features[0])), np.float32)
        for feature_ids in features:
            scores[BEGIN] += self.weights[BEGIN].take(feature_ids)
            scores[INSIDE] += self.weights[INSIDE].take(feature_ids)
        return scores.T

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the Viterbi tags for concatenated sequences of the given lengths.

        Best paths merge within a few tokens, so this uses vectorized fixed-point iteration instead of a sequential
        pass. Each token is initialized as if both neighbors were ``OUTSIDE``, then only the neighbors of changed tokens
        are recomputed until convergence. The result is identical to that of the standard recurrence.
        """
        transitions, scores = self.transitions, scores.T
        has_previous = np.ones(scores.shape[1] + 1, bool)
        has_previous[0] = has_previous[np.cumsum(lengths)] = False

        best_scores = _subtract_max(scores + transitions[OUTSIDE][:, None])
        pending = np.flatnonzero(has_previous)
        while pending.size:
            previous_scores = best_scores.take(pending - 1, axis=1)
            incoming_scores = reduce(
                np.maximum,
                (
                    previous_scores[tag] + transitions[tag][:, None]
                    for tag in range(NUM_TAGS)
                ),
            )
            updated = _subtract_max(scores.take(pending, axis=1) + incoming_scores)
            changed = np.flatnonzero(
                (updated != best_scores.take(pending, axis=1)).any(axis=0)
            )
            best_scores[:, pending[changed]] = updated[:, changed]
            pending = pending[changed] + 1
            pending = pending[has_previous[pending]]

        tags = (best_scores + transitions[:, [OUTSIDE]]).argmax(axis=0)
        changed = np.flatnonzero(tags != OUTSIDE)
        while changed.size:
            pending = changed[has_previous[changed]] - 1
            updated = (
                best_scores[:, pending] + transitions[:, tags[pending + 1]]
            ).argmax(axis=0)
            changed = pending[updated != tags[pending]]
            tags[pending] = updated
        return tags


def _subtract_max(scores: np.ndarray) -> np.ndarray:
    return scores - scores.max(axis=0)


def _get_timestep_indices(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep across all sequences, ordered by descending sequence length."""
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    sorted_starts = starts[order]
    return [
        sorted_starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)
    ]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timestep_indices: Sequence[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-token tag marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    log_partition, alphas = max_scores.sum(), []
    for token_indices in timestep_indices:
        alpha = (
            alphas[-1][: len(token_indices)] @ exp_transitions
            if alphas
            else exp_transitions[OUTSIDE]
        ) * exp_emissions[token_indices]
        normalizers = alpha @ np.ones((NUM_TAGS, 1))
        log_partition += np.log(normalizers).sum()
        alphas.append(alpha / normalizers)

    marginals = np.zeros_like(scores)
    expected_transitions = np.zeros((NUM_TAGS, NUM_TAGS))
    next_marginals = np.zeros((0, NUM_TAGS))
    for token_indices, alpha in zip(
        reversed(timestep_indices), reversed(alphas), strict=True
    ):
        predicted = alpha @ exp_transitions
        log_partition += np.log(predicted[len(next_marginals) :, OUTSIDE]).sum()
        end_marginals = np.eye(NUM_TAGS)[
            np.full(len(token_indices) - len(next_marginals), OUTSIDE)
        ]
        ratios = np.vstack((next_marginals, end_marginals)) / predicted
        expected_transitions += alpha.T @ ratios * exp_transitions
        marginals[token_indices] = next_marginals = alpha * (ratios @ exp_transitions.T)
    expected_transitions[OUTSIDE] += next_marginals.sum(axis=0)
    return log_partition, marginals, expected_transitions
