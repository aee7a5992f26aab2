"""Sparse linear win models fitted with the proximal Newton method (Lee, Sun and Saunders, 2014).

Each pass over the examples computes the gradient and Hessian of the loss at the current weights. The resulting
penalised quadratic has one variable per hero and is minimised without reading the data. All models share each pass, so
a full regularisation path takes about as many passes as a single fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pickwise.game import NUM_HEROES
from pickwise.model.linear import (
    MODELS_PER_PASS,
    LinearModel,
    LossStats,
    compute_loss_stats,
)

_MAX_INNER_STEPS = 20_000


@dataclass(frozen=True, order=True)
class ElasticNet:
    """Elastic net regulariser: ``penalty * (l1_ratio * ||w||_1 + (1 - l1_ratio) / 2 * ||w||_2^2)``."""

    penalty: float
    l1_ratio: float

    def __post_init__(self) -> None:
        if not (self.penalty > 0 and 0 <= self.l1_ratio <= 1):
            raise ValueError(
                f"the penalty must be positive, and the ratio lie in 0..1: {self}"
            )

    @property
    def l1(self) -> float:
        return self.penalty * self.l1_ratio

    @property
    def l2(self) -> float:
        return self.penalty * (1 - self.l1_ratio)

    def cost(self, weights: np.ndarray) -> float:
        return self.l1 * np.abs(weights).sum() + self.l2 / 2 * weights @ weights

    def violation(self, weights: np.ndarray, gradient: np.ndarray) -> float:
        """Return the KKT violation, given the loss ``gradient``.

        This is the largest entry of the minimum-norm subgradient, which is 0 at the optimum.
        """
        smooth_grad = gradient + self.l2 * weights
        return np.where(
            weights != 0,
            np.abs(smooth_grad + self.l1 * np.sign(weights)),
            np.abs(smooth_grad) - self.l1,
        ).max()

    def newton_step(
        self, start: np.ndarray, stats: LossStats, tolerance: float
    ) -> np.ndarray:
        """Return the weights that minimise the penalty plus the quadratic approximation of the loss at ``start``.

        Uses accelerated proximal gradient descent with adaptive restart: momentum is reset when it points in an ascent
        direction. Step sizes are scaled by each hero's curvature; otherwise rarely picked heroes would converge slowly.
        """
        step_sizes = 1 / np.maximum(
            np.abs(stats.curvature).sum(axis=1) + self.l2, 1e-12
        )
        weights = start
        lookahead = start
        momentum_steps = 0
        for _ in range(_MAX_INNER_STEPS):
            updated = lookahead - step_sizes * (
                stats.gradient
                + stats.curvature @ (lookahead - start)
                + self.l2 * lookahead
            )
            previous = weights
            weights = updated - np.clip(
                updated, -step_sizes * self.l1, step_sizes * self.l1
            )
            if (
                self.violation(
                    weights, stats.gradient + stats.curvature @ (weights - start)
                )
                <= tolerance
            ):
                break
            momentum_steps = (
                0
                if (lookahead - weights) / step_sizes @ (weights - previous) > 0
                else momentum_steps + 1
            )
            lookahead = weights + momentum_steps / (momentum_steps + 3) * (
                weights - previous
            )
        return weights


def fit_elastic_nets(
    examples: DataFrame,
    group: str,
    nets: Sequence[ElasticNet],
    tolerance: float = 1e-7,
    max_passes: int = 100,
) -> list[LinearModel]:
    """Fit one model per entry of ``nets``, minimising its penalty plus mean cross-entropy on one ``group`` of examples.

    A fit converges when a pass confirms that its ``violation`` is within ``tolerance``. Steps that increase the
    objective are halved. Heroes whose effect doesn't outweigh the penalty, such as those never picked, get a weight of
    exactly 0.
    """
    accepted = {key: (np.inf, np.zeros(NUM_HEROES)) for key in range(len(nets))}
    trial_weights = {key: weights for key, (_, weights) in accepted.items()}
    models = {}
    pass_counts = dict.fromkeys(trial_weights, 0)
    while keys := list(trial_weights)[:MODELS_PER_PASS]:
        for key, stats in zip(
            keys,
            compute_loss_stats(
                examples, [(group, trial_weights[key]) for key in keys], curvature=True
            ),
        ):
            weights, net = trial_weights[key], nets[key]
            objective = stats.loss + net.cost(weights)
            violation = net.violation(weights, stats.gradient)
            pass_counts[key] += 1
            if violation <= tolerance:
                model_args = stats.picks, net.l2, stats.examples, stats.known_loss
                models[key] = LinearModel(
                    trial_weights.pop(key), *model_args, l1_penalty=net.l1
                )
            elif pass_counts[key] >= max_passes:
                raise ArithmeticError(
                    f"no convergence for {net} in {max_passes} passes"
                )
            elif objective > accepted[key][0] + 1e-12:
                trial_weights[key] = (weights + accepted[key][1]) / 2
            else:
                accepted[key] = objective, weights
                trial_weights[key] = net.newton_step(
                    weights, stats, max(tolerance / 10, violation / 1000)
                )
    return [models[key] for key in range(len(nets))]
