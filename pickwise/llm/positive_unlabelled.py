"""Positive-unlabelled (PU) learning of a linear classifier, using the non-negative risk of Kiryo et al. (2017).

Unlabelled data is a mixture of both classes. With all examples treated as negative, the unlabelled loss minus ``prior``
times the positive loss therefore estimates the loss on the true negatives. Overfitting the positives drives this
estimate below zero, so it is clipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from pickwise.llm.arrays import sigmoid

_INITIAL_STEP = 1.0
_INITIAL_INTERCEPT_STEP = 0.2
_MAX_STEP = 2.0


@dataclass(frozen=True)
class SparseExamples:
    """Sparse feature matrix of ``size`` examples in coordinate (COO) format.

    Model parameter vectors hold one weight per column, followed by the intercept.
    """

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def with_columns(self, column_mask: np.ndarray) -> SparseExamples:
        """Return the same examples with only the selected columns, reindexed from zero."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        return SparseExamples(
            self.size,
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.values[entry_mask],
        )

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each example with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)

    def chances(self, parameters: np.ndarray) -> np.ndarray:
        return sigmoid(parameters[-1] + self.weighed(parameters))

    def loss_as_negatives(
        self, parameters: np.ndarray, sample_weights: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the gradient of the weighted total sigmoid loss, then the loss, treating all examples as negative."""
        probabilities = self.chances(parameters)
        logit_gradients = sample_weights * probabilities * (1 - probabilities)
        weight_gradients = np.bincount(
            self.columns, self.values * logit_gradients[self.rows], len(parameters) - 1
        )
        return np.append(
            weight_gradients,
            [logit_gradients.sum(), (sample_weights * probabilities).sum()],
        )


def non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Compute the risk and the update gradient from the mean ``loss_as_negatives`` of both samples.

    If the estimated negative-class risk is below zero, the update only pushes that estimate back up.
    """
    negative = unlabelled - prior * positive
    risk = prior * (1 - positive[-1]) + max(negative[-1], 0)
    return risk, (negative - prior * positive if negative[-1] >= 0 else -negative)[:-1]


def minimise_risk(
    positives: SparseExamples,
    unlabelled_loss: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    prior: float,
    passes: int,
    weight_decay: float = 0.001,
) -> np.ndarray:
    """Return the lowest-risk parameters found in ``passes`` calls to ``unlabelled_loss``. Weights are non-negative.

    Each call scans the corpus, so this uses Rprop: every parameter has its own step size and follows only the sign of
    its gradient, which lets rare features move as far as common ones in a few iterations.
    """
    parameters = np.append(np.zeros(n_columns), math.log(prior / (1 - prior)))
    steps = np.append(np.full(n_columns, _INITIAL_STEP), _INITIAL_INTERCEPT_STEP)
    prev_signs = np.zeros(n_columns + 1)
    penalties = np.append(np.full(n_columns, weight_decay * prior / positives.size), 0)
    history = []
    for _ in range(passes):
        positive_loss = positives.loss_as_negatives(parameters) / positives.size
        risk, gradient = non_negative_risk(
            positive_loss, unlabelled_loss(parameters), prior
        )
        history.append((risk + penalties @ parameters**2 / 2, parameters))

        signs = np.sign(gradient + penalties * parameters)
        sign_flipped = signs * prev_signs < 0
        steps = np.minimum(
            steps * np.select([sign_flipped, signs * prev_signs > 0], [0.5, 1.2], 1),
            _MAX_STEP,
        )
        prev_signs = np.where(sign_flipped, 0, signs)
        parameters = parameters - prev_signs * steps
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return min(history, key=lambda entry: entry[0])[1]
