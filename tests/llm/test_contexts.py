from collections import Counter

import numpy as np
import pytest

from pickwise.llm import branches
from pickwise.llm.contexts import (
    Paths,
    Smoothing,
    distinct_pairs,
    frequent_keys,
    lookup_keys,
    count_pairs,
)
from pickwise.llm.parcels import PayloadLayout, sort_with_indices
from pickwise.llm.vocabulary import END, UNKNOWN


@pytest.mark.parametrize("size", [0, 1, 4095, 4096])
@pytest.mark.parametrize("top", [3, 2**20, 2**52, 2**63])
def test_sort_is_stable_for_any_key_width(size, top):
    rng = np.random.default_rng(size)
    keys = rng.choice(np.append(rng.integers(0, top, 100), top - 1), size)
    sorted_keys, indices = sort_with_indices(keys)
    assert list(zip(sorted_keys, indices)) == sorted(zip(keys, range(size)))


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_key_lookup_and_counting_handle_hash_collisions(size):
    rng = np.random.default_rng(size)
    key_pool = np.append([0, -1, -(2**63)], rng.integers(-(2**63), 2**63, 2 * size))
    known_keys = key_pool[:size]
    keys = rng.choice(key_pool, 6 * size + 5)
    index_by_key = {key: index for index, key in enumerate(known_keys.tolist())}
    assert lookup_keys(keys, known_keys).tolist() == [
        index_by_key.get(key, -1) for key in keys.tolist()
    ]

    first_indices, counts, node_ids = frequent_keys(keys, 2.5)
    expected_counts = {
        key: count for key, count in Counter(keys.tolist()).items() if count >= 3
    }
    assert sorted(zip(keys[first_indices], counts)) == sorted(expected_counts.items())
    node_id_by_key = {
        key: node_id for node_id, key in enumerate(keys[first_indices].tolist())
    }
    assert node_ids.tolist() == [node_id_by_key.get(key, -1) for key in keys.tolist()]


def test_counts_pairs_with_max_symbol_and_state_values():
    rng = np.random.default_rng(0)
    symbols = rng.choice([0, 5, 2**37 - 1], 200)
    states = rng.choice([0, 9, 2**26 - 1], 200)
    pair_symbols, pair_states, codes = distinct_pairs(symbols, states)
    assert (pair_symbols[codes] == symbols).all() and (
        pair_states[codes] == states
    ).all()
    expected = [
        (*pair, count) for pair, count in sorted(Counter(zip(symbols, states)).items())
    ]
    assert (
        list(zip(pair_symbols, pair_states, np.bincount(codes)))
        == list(zip(*count_pairs(symbols, states)))
        == expected
    )


def test_path_stops_at_text_start_and_before_rare_token():
    paths = Paths.of(
        np.array([2, END, 3, 9, 4, END], np.uint32),
        np.array([0, 3, 5]),
        max_depth=3,
        first_rare=9,
    )
    assert paths.tokens.T.tolist() == [
        [2, END, UNKNOWN, UNKNOWN],
        [9, 3, END, UNKNOWN],
        [END, 4, UNKNOWN, UNKNOWN],
    ]


def test_root_probabilities_use_counts_of_common_and_rare_tokens():
    count_steps = np.array([0, 1, 2, 2**17, 2**18]), np.array([4, 0, 2, 1, 0])
    smoothing = Smoothing(
        None, np.array([89.0]), np.array([10.0]), 0.8, 10.0, *count_steps
    )
    probabilities = smoothing.at_root(
        np.array([END, UNKNOWN, 2**17 - 1, 2**17, 2**18 - 1, 2**18], np.uint32)
    )
    assert probabilities.tolist() == [0.05, 0.01, 0.03, 0.02, 0.02, 0.01]


def test_paths_round_trip_through_payload_and_partition_by_branch():
    token_ids = np.append(
        np.random.default_rng(0).integers(0, 5000, 100_000), END
    ).astype(np.uint32)
    paths = Paths.of(token_ids, slice(None), max_depth=2, first_rare=4000)
    layout = PayloadLayout([3] * 3)
    assert (
        layout.unpack(layout.pack(paths.tokens, np.array([0, 7, len(token_ids)])))[0]
        == paths.tokens
    ).all()

    partitions = list(branches._partition_paths(paths, paths.start()))
    assert (
        sorted(np.concatenate([rows for rows, *_ in partitions]))
        == paths.start().rows.tolist()
    )
    for rows, partition_paths, traversal in partitions:
        assert (partition_paths.tokens == paths.tokens[:, rows]).all() and (
            traversal.keys == partition_paths.start().keys
        ).all()
    assert sum(len(set(traversal.keys)) for *_, traversal in partitions) == len(
        set(paths.start().keys)
    )
