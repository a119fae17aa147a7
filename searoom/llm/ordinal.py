"""Cumulative-link ordinal regression on sparse binary features.

All classes share one weight per feature. An example's margin is the sum of its feature weights, and
P(label > k) = sigmoid(margin - threshold[k]), where the thresholds increase with k.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 600
_INITIAL_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class Presence:
    """A sparse binary matrix in coordinate (COO) format: example `rows[i]` has feature `columns[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each example."""
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum `values` over the examples that have it."""
        return np.bincount(self.columns, values[self.rows], self.shape[1])

    def only(self, feature_mask: np.ndarray) -> "Presence":
        """Return a matrix of the same shape containing only the features selected by `feature_mask`."""
        entry_mask = feature_mask[self.columns]
        return Presence(self.rows[entry_mask], self.columns[entry_mask], self.shape)


def fit_ordinal(
    features: Presence, labels: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood. Labels 0, 1, ... must all be present.

    Classes are weighted equally regardless of frequency. Feature weights are non-negative and L1-regularized,
    so most are zero. Thresholds are non-negative and increasing, so an example without features gets the
    lowest label. Optimization uses Adam, projected onto these constraints.
    """
    n_features = features.shape[1]
    class_counts = np.bincount(labels)
    sample_weights = (len(labels) / len(class_counts) / class_counts)[labels]
    # Parameter layout: feature weights, the first threshold, then the gaps between consecutive thresholds.
    lower_bounds = np.concatenate(
        [np.zeros(n_features + 1), np.full(len(class_counts) - 2, _MIN_THRESHOLD_GAP)]
    )
    parameters = np.concatenate(
        [np.zeros(n_features + 1), np.ones(len(class_counts) - 2)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_ITERATIONS + 1):
        margins = features.margins(parameters[:n_features])
        lower_grad, upper_grad = sample_weights * _compute_threshold_gradients(
            margins, np.cumsum(parameters[n_features:]), labels
        )
        threshold_grad = (
            np.bincount(labels, lower_grad)[1:] + np.bincount(labels, upper_grad)[:-1]
        )
        weight_grad = l1_penalty - features.totals(lower_grad + upper_grad)
        gradient = np.concatenate([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        parameters = np.maximum(
            parameters
            - _INITIAL_LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction,
            lower_bounds,
        )
    return parameters[:n_features], np.cumsum(parameters[n_features:])


def _compute_threshold_gradients(
    margins: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each example's negative log-likelihood gradient with respect to its lower and upper thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gap_term = (1 / np.expm1(np.diff(cutpoints)))[labels]
    prob_below = _sigmoid(cutpoints[labels] - margins)
    prob_above = _sigmoid(margins - cutpoints[labels + 1])
    return np.stack([prob_below + gap_term, -prob_above - gap_term])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
