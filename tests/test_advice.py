"""Compare the ranks of played heroes with the ranks from exhaustively scoring every candidate."""

import numpy as np
import pytest

from pickwise.model import advice
from pickwise.model.arrays import OPEN_SLOT
from pickwise.model.network import Architecture, Network

ARCHITECTURES = [
    Architecture(6, (5,), (4,), num_heroes=60),
    Architecture(
        6, (5, 4), (4,), is_symmetric=False, teammate_connections=False, num_heroes=60
    ),
    Architecture(6, (8, 8, 8), (8, 4), num_heroes=60),
]
DRAFTS = np.random.default_rng(0).integers(0, 60, (40, 10))
CANDIDATES = np.array([*range(1, 64), 0])


def make_network_with_duplicate_heroes(architecture):
    network = Network(
        architecture, np.random.default_rng(1).normal(0.05, 0.4, architecture.size)
    )
    network.tensors["embedding"][31:] = network.tensors["embedding"][1:30] + 1e-9
    return network


def assert_ranks_are_exact(network):
    ranks, probabilities = advice.rank_played_picks(network, DRAFTS, CANDIDATES)
    for side, slot in enumerate((4, 9)):
        open_drafts = np.where(np.arange(10) == slot, OPEN_SLOT, DRAFTS)
        for row, ranked in enumerate(
            zip(
                *advice.recommend_last_picks(
                    network, open_drafts, CANDIDATES, len(CANDIDATES)
                )
            )
        ):
            heroes = ranked[0].tolist()
            played_hero = DRAFTS[row, slot]
            rank = (
                heroes.index(played_hero) + 1
                if played_hero and played_hero in heroes
                else 0
            )
            expected = [ranked[1][rank - 1] if rank else 0, ranked[1][0]]
            assert ranks[row, side] == rank
            assert probabilities[row, 2 * side : 2 * side + 2] == pytest.approx(
                expected, abs=1e-13
            )


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_trial_logits_match_full_draft_logits(architecture):
    network = make_network_with_duplicate_heroes(architecture)
    heroes = np.arange(60)
    expected = [
        network.logits(np.where(np.arange(10) == 9, hero, DRAFTS)) for hero in heroes
    ]
    assert network.trial_logits(DRAFTS, 9, heroes).T == pytest.approx(
        np.array(expected), abs=1e-10
    )


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_ranks_are_exact_for_heroes_tied_in_single_precision(architecture):
    assert_ranks_are_exact(make_network_with_duplicate_heroes(architecture))


@pytest.mark.parametrize("fault", [np.nan, -1])
def test_incorrect_logit_estimates_do_not_affect_ranks(monkeypatch, fault):
    original_trial_logits = Network.trial_logits
    monkeypatch.setattr(
        Network, "trial_logits", lambda *args: fault * original_trial_logits(*args)
    )
    assert_ranks_are_exact(make_network_with_duplicate_heroes(ARCHITECTURES[0]))


def test_only_close_candidates_are_rescored_exactly(monkeypatch):
    batch_sizes, original_odds = [], advice.odds
    monkeypatch.setattr(
        advice,
        "odds",
        lambda network, drafts: batch_sizes.append(len(drafts))
        or original_odds(network, drafts),
    )
    advice.rank_played_picks(
        make_network_with_duplicate_heroes(ARCHITECTURES[0]), DRAFTS, CANDIDATES
    )
    assert sum(batch_sizes) < 2 * len(DRAFTS) * 15
