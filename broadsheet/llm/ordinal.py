"""Cumulative-link (proportional odds) ordinal regression on a bounded sample of sparse rows (McCullagh 1980).

Each row's score is the sum of its feature weights and is compared with ordered thresholds:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 500
_LEARNING_RATE = 0.4
_MIN_THRESHOLD_GAP = 1e-3


class Sample(NamedTuple):
    """Training data with sparse binary features in coordinate (COO) format.

    Row ``rows[i]`` has feature ``features[i]``. Row ``r`` has sample weight ``counts[r]``.
    """

    rows: np.ndarray
    features: np.ndarray
    levels: np.ndarray
    counts: np.ndarray


def gradients(
    sample: Sample, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the negative log-likelihood with respect to the weights and thresholds."""
    scores = np.bincount(sample.rows, weights[sample.features], len(sample.levels))
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[sample.levels]
    upper = cutpoints[sample.levels + 1]
    # A level's probability is sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper)).
    prob_above, prob_below = (
        0.5 + 0.5 * np.tanh(logit / 2) for logit in (scores - upper, lower - scores)
    )
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    cutpoint_grad = np.bincount(
        sample.levels, sample.counts * (prob_below + gap_term), len(cutpoints)
    )
    cutpoint_grad -= np.bincount(
        sample.levels + 1, sample.counts * (prob_above + gap_term), len(cutpoints)
    )
    score_grad = sample.counts * (prob_above - prob_below)
    return (
        np.bincount(sample.features, score_grad[sample.rows], len(weights)),
        cutpoint_grad[1:-1],
    )


def fit(sample: Sample, penalties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds using projected Adam with per-weight ridge penalties.

    Thresholds are non-negative, so a row with no features gets the lowest level. Every level must occur in the sample.
    """
    cumulative_probs = (
        np.cumsum(np.bincount(sample.levels, sample.counts))[:-1] / sample.counts.sum()
    )
    params = np.concatenate(
        [np.zeros(len(penalties)), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    weights = params[: len(penalties)]
    thresholds = params[len(penalties) :]
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weight_grad, threshold_grad = gradients(sample, weights, thresholds)
        gradient = np.concatenate([weight_grad + penalties * weights, threshold_grad])
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        weights[:] = np.maximum(weights, 0)
        thresholds[:] = np.maximum.accumulate(np.maximum(thresholds - gaps, 0)) + gaps
    return weights, thresholds
