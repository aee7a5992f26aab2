"""The linear win model: radiant's log-odds are its heroes' summed weights minus dire's.

It is the simplest side-symmetric member of the model family. With so few weights, one pass over the examples yields
the exact gradient and curvature, so Newton's method needs about five passes where L-BFGS needs dozens. Several models
(weight decays, patches) share every pass. Examples have the columns ``group``, ``draft`` and ``label``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

from pickwise.game import DRAFT_SIZE, NUM_HEROES, PADDING_ID, TEAM_SIZE
from pickwise.model.arrays import to_draft_matrix
from pickwise.model.network import sigmoid, summed_cross_entropy
from pickwise.model.passes import KeyedVectors, sum_over_partitions

# A model's sums take about 150 KB per task; this many models share a pass.
MODELS_PER_PASS = 64


@dataclass(frozen=True)
class LinearModel:
    """Weights and training picks by hero id, with what the fit saw. Losses are None without examples."""

    weights: np.ndarray
    picks: np.ndarray
    weight_decay: float
    examples: int
    train_loss: float | None
    val_loss: float | None = None
    l1_penalty: float = 0.0

    def heroes(self) -> list[dict]:
        """One row per hero, without the padding id."""
        heroes = range(1, NUM_HEROES)
        return [
            {"hero_id": hero, "picks": self.picks[hero], "weight": self.weights[hero]}
            for hero in heroes
        ]

    def win_probability(self, draft: Column) -> Column:
        """Radiant's chance for a scorable draft, as a plain expression."""
        weights = lit(self.weights)
        slots = [weights[draft[slot]] for slot in range(DRAFT_SIZE)]
        return 1 / (1 + exp(sum(slots[TEAM_SIZE:]) - sum(slots[:TEAM_SIZE])))


class LossStats(NamedTuple):
    """Mean cross-entropy of some weights on one group, with its derivatives; all zeros for an empty group."""

    examples: int
    loss: float
    picks: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray

    @property
    def known_loss(self) -> float | None:
        return self.loss if self.examples else None


def compute_loss_stats(
    examples: DataFrame,
    probes: Sequence[tuple[str, np.ndarray]],
    curvature: bool = False,
) -> list[LossStats]:
    """Measure every (group, weights) pair of ``probes`` in one pass."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> KeyedVectors:
        for batch in batches:
            for group in dict(probes):
                rows = batch.filter(pc.equal(batch["group"], group))
                drafts = to_draft_matrix(rows["draft"])
                labels = rows["label"].to_numpy()
                for key, (probed, weights) in enumerate(probes):
                    if probed == group:
                        yield key, _compute_partial_sums(
                            drafts, labels, weights, curvature
                        )

    sums = sum_over_partitions(examples, summarize)
    nothing = np.zeros(2 + NUM_HEROES * (2 + NUM_HEROES * curvature))
    return [_unpack_loss_stats(sums.get(key, nothing)) for key in range(len(probes))]


def fit_linear(
    examples: DataFrame,
    fits: Sequence[tuple[str, float]],
    tolerance: float = 1e-7,
    max_passes: int = 100,
) -> list[LinearModel]:
    """For every (group, weight_decay), minimise mean cross-entropy plus weight_decay / 2 times the squared weights.

    The objective is strongly convex, so the gradient bounds its distance from the minimum: a fit ends when that bound
    is within ``tolerance``. A step that makes things worse is halved.
    """
    if any(decay <= 0 for _, decay in fits):
        raise ValueError(
            "weight_decay must be positive: adding a constant to all weights changes no prediction"
        )
    accepted = {key: (np.inf, np.zeros(NUM_HEROES)) for key in range(len(fits))}
    trials = {key: weights for key, (_, weights) in accepted.items()}
    models, passes = {}, dict.fromkeys(trials, 0)
    while keys := list(trials)[:MODELS_PER_PASS]:
        for key, found in zip(
            keys,
            compute_loss_stats(
                examples, [(fits[key][0], trials[key]) for key in keys], curvature=True
            ),
        ):
            weights, decay = trials[key], fits[key][1]
            objective = found.loss + decay / 2 * weights @ weights
            gradient = found.gradient + decay * weights
            passes[key] += 1
            if gradient @ gradient / (2 * decay) <= tolerance:
                models[key] = LinearModel(
                    trials.pop(key),
                    found.picks,
                    decay,
                    found.examples,
                    found.known_loss,
                )
            elif passes[key] >= max_passes:
                raise ArithmeticError(
                    f"no convergence for {fits[key]} in {max_passes} passes"
                )
            elif objective > accepted[key][0]:
                trials[key] = (weights + accepted[key][1]) / 2
            else:
                accepted[key] = objective, weights
                trials[key] = weights - np.linalg.solve(
                    found.curvature + decay * np.eye(NUM_HEROES), gradient
                )
    return [models[key] for key in range(len(fits))]


def _compute_partial_sums(
    drafts: np.ndarray, labels: np.ndarray, weights: np.ndarray, curvature: bool
) -> np.ndarray:
    """The parts of a Measurement, summed over some examples and laid end to end."""
    sides = drafts[:, :TEAM_SIZE], drafts[:, TEAM_SIZE:]
    logits = np.subtract(*(weights[side].sum(axis=1) for side in sides))
    chances = sigmoid(logits)
    errors = (chances - labels).repeat(TEAM_SIZE)
    gradient = np.subtract(
        *(np.bincount(side.ravel(), errors, NUM_HEROES) for side in sides)
    )
    gradient[PADDING_ID] = 0
    picks = np.bincount(drafts.ravel(), minlength=NUM_HEROES)
    second = (
        _compute_hessian(drafts, np.sqrt(chances * (1 - chances))).ravel()
        if curvature
        else []
    )
    return np.concatenate(
        [[len(labels), summed_cross_entropy(logits, labels)], picks, gradient, second]
    )


def _compute_hessian(drafts: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """The summed outer products of the drafts' scaled radiant-minus-dire vectors."""
    vectors = np.zeros((len(drafts), NUM_HEROES))
    for slot in range(DRAFT_SIZE):
        vectors[np.arange(len(drafts)), drafts[:, slot]] += (
            scales if slot < TEAM_SIZE else -scales
        )
    vectors[:, PADDING_ID] = 0
    return vectors.T @ vectors


def _unpack_loss_stats(sums: np.ndarray) -> LossStats:
    (count, loss), picks, gradient, curvature = np.split(
        sums, np.cumsum([2, NUM_HEROES, NUM_HEROES])
    )
    divisor = max(count, 1)
    curvature = curvature.reshape(-1, NUM_HEROES) / divisor
    return LossStats(
        int(count),
        float(loss / divisor),
        picks.astype(np.int64),
        gradient / divisor,
        curvature,
    )
