"""Network inference on a batch of drafts: win probabilities, per-pick contributions and pick recommendations.

Except for ``odds``, the public functions return two matrices with one row per draft: hero ids or ranks, and
probabilities. ``candidates`` are hero ids in ascending order, so ties are broken by the lower id.
"""

from __future__ import annotations

import numpy as np

from pickwise.game import DRAFT_SIZE, PADDING_ID, TEAM_SIZE
from pickwise.model.arrays import OPEN_SLOT, apply_in_chunks
from pickwise.model.network import Network, sigmoid

# Estimated probabilities that differ by more than this can be ranked without exact scoring; their error is about 1e-6.
_SCREENING_TOLERANCE = 1e-3


def odds(network: Network, drafts: np.ndarray, both_sides: bool = False) -> np.ndarray:
    """Return radiant's win probability per draft as one column; ``both_sides`` adds another with the teams swapped."""

    def score_chunk(chunk: np.ndarray) -> np.ndarray:
        radiant, dire = network.team_vectors(chunk)
        differences = (
            [radiant - dire, dire - radiant] if both_sides else [radiant - dire]
        )
        return sigmoid(
            np.column_stack([network.head(difference) for difference in differences])
        )

    # Sort each team so that floating-point rounding is independent of pick order.
    return apply_in_chunks(
        score_chunk, np.sort(drafts.reshape(-1, TEAM_SIZE)).reshape(-1, DRAFT_SIZE)
    )


def leave_one_out(
    network: Network, drafts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the drafts and radiant's win probability for each full draft, then with each slot masked in turn."""
    variants = np.where(
        np.eye(DRAFT_SIZE + 1, DRAFT_SIZE, k=-1, dtype=bool),
        PADDING_ID,
        drafts[:, None],
    )
    return drafts, odds(network, variants).reshape(len(drafts), -1)


def recommend_last_picks(
    network: Network, drafts: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` heroes for each draft's single open slot, with the picking side's win probabilities.

    Results are padded when too few candidates are available.
    """
    slots = (drafts == OPEN_SLOT).argmax(axis=1)
    return _select_top_candidates(
        _score_candidates(network, drafts, slots, candidates), slots, candidates, count
    )


def rank_played_picks(
    network: Network, drafts: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rank each side's last pick among the candidates.

    Returns the ranks (0 if unranked) and each side's win probabilities with the played pick and with the best pick.
    """
    ranks, probs = [], []
    for slot in (TEAM_SIZE - 1, DRAFT_SIZE - 1):
        candidate_probs = _screen_candidates(network, drafts, slot, candidates)
        ranking, ranked_probs = _select_top_candidates(
            candidate_probs, np.full(len(drafts), slot), candidates, len(candidates)
        )
        is_played = (ranking == drafts[:, slot, None]) & (ranking != PADDING_ID)
        ranks.append(is_played.any(axis=1) * (is_played.argmax(axis=1) + 1))
        probs += [ranked_probs.sum(axis=1, where=is_played), ranked_probs[:, 0]]
    return np.column_stack(ranks).astype(np.int32), np.column_stack(probs)


def complete_greedily(
    network: Network, drafts: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily fill open slots in order, returning the completed drafts and radiant's win probabilities."""
    drafts = drafts.copy()
    for slot in range(DRAFT_SIZE):
        rows = np.flatnonzero(drafts[:, slot] == OPEN_SLOT)
        probs = _score_candidates(
            network, drafts[rows], np.full(len(rows), slot), candidates
        )
        best_indices = np.argsort(
            -probs if slot < TEAM_SIZE else probs, axis=1, kind="stable"
        )[:, 0]
        drafts[rows, slot] = np.where(
            np.isnan(probs).all(axis=1), PADDING_ID, candidates[best_indices]
        )
    return drafts, odds(network, drafts)


def _select_top_candidates(
    probs: np.ndarray, slots: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given radiant's ``probs``, return the picking side's top ``count`` candidates and its win probabilities."""
    probs = np.where((slots < TEAM_SIZE)[:, None], probs, 1 - probs)
    top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :count]
    probs = np.take_along_axis(probs, top_indices, axis=1)
    return np.where(np.isnan(probs), PADDING_ID, candidates[top_indices]), probs


def _screen_candidates(
    network: Network, drafts: np.ndarray, slot: int, candidates: np.ndarray
) -> np.ndarray:
    """Approximate ``_score_candidates`` for a filled slot, keeping reported ranks and probabilities exact.

    All candidates are scored in float32. The played hero, the best candidate and any within the screening tolerance of
    either are then rescored exactly. If this reveals an error of at least a tenth of the tolerance, all candidates for
    that draft are rescored exactly.
    """
    open_drafts = np.where(np.arange(DRAFT_SIZE) == slot, OPEN_SLOT, drafts)
    slots = np.full(len(drafts), slot)
    is_available = _is_available(network, open_drafts, candidates)
    fp32_network = Network(network.architecture, network.parameters.astype(np.float32))
    known_ids = np.where(
        candidates < network.architecture.num_heroes, candidates, PADDING_ID
    )
    estimates = sigmoid(
        apply_in_chunks(
            lambda chunk: fp32_network.trial_logits(chunk, slot, known_ids), drafts
        ).astype(np.float64)
    )

    side_probs = estimates if slot < TEAM_SIZE else 1 - estimates
    played_prob = side_probs.sum(
        axis=1, where=candidates == drafts[:, slot, None], keepdims=True
    )
    best_prob = side_probs.max(axis=1, where=is_available, initial=0, keepdims=True)
    is_close = is_available & ~(
        (np.abs(side_probs - played_prob) > _SCREENING_TOLERANCE)
        & (best_prob - side_probs > _SCREENING_TOLERANCE)
    )
    exact_probs = _score_candidates(network, open_drafts, slots, candidates, is_close)
    probs = np.where(is_available & ~is_close, estimates, exact_probs)
    needs_rescore = (
        is_close & ~(np.abs(exact_probs - estimates) < _SCREENING_TOLERANCE / 10)
    ).any(axis=1)
    probs[needs_rescore] = _score_candidates(
        network, open_drafts[needs_rescore], slots[needs_rescore], candidates
    )
    return probs


def _is_available(
    network: Network, drafts: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    is_known = (candidates != PADDING_ID) & (
        candidates < network.architecture.num_heroes
    )
    return is_known & (drafts[:, :, None] != candidates).all(axis=1)


def _score_candidates(
    network: Network,
    drafts: np.ndarray,
    slots: np.ndarray,
    candidates: np.ndarray,
    mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Return radiant's win probability with each candidate placed in each draft's slot.

    The result is NaN for padding, unknown or already picked heroes, and candidates not selected by ``mask``.
    """
    should_score = _is_available(network, drafts, candidates) & mask
    rows, columns = np.nonzero(should_score)
    trial_drafts = np.maximum(drafts, PADDING_ID)[rows]
    trial_drafts[np.arange(len(rows)), slots[rows]] = candidates[columns]
    probs = np.full(should_score.shape, np.nan)
    probs[should_score] = odds(network, trial_drafts)[:, 0]
    return probs
