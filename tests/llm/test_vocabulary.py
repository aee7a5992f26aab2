from collections import Counter

import numpy as np
import pytest

from pickwise.llm.parcels import PayloadLayout, restore_request_order
from pickwise.llm.vocabulary import END, UNKNOWN, Vocabulary
from tests.llm import by_hand
from tests.llm.samples import EDGE_CASE_ROWS, make_df


@pytest.mark.parametrize("size", [0, 7, 5000])
def test_payloads_round_trip_entries_grouped_by_destination(size):
    rng = np.random.default_rng(size)
    layout = PayloadLayout([1, 3, 8])
    destinations = rng.integers(0, 3, size)
    columns = [rng.integers(0, high, size) for high in (2**8, 2**24, 2**63)]
    distinct_destinations, payloads = layout.post(destinations, columns)
    unpacked, offsets = layout.unpack(payloads)
    assert np.repeat(distinct_destinations, np.diff(offsets)).tolist() == sorted(
        destinations
    )
    assert [
        restore_request_order(column, destinations).tolist() for column in unpacked
    ] == [column.tolist() for column in columns]


def test_token_ids_are_assigned_by_word_frequency(spark):
    vocabulary = Vocabulary.of(
        make_df(spark, EDGE_CASE_ROWS).select("text"), chunk_bytes=1000
    )
    counts = Counter(
        word
        for _, text in EDGE_CASE_ROWS
        for word in by_hand.split_on_whitespace(by_hand.ascii_lower(text))
    )
    encoded, _ = vocabulary.encode(
        make_df(spark, [(1, " ".join([*counts, "unheard-of"]))]), shard_bytes=2**20
    )
    ((*tokens, unknown, end),), _ = PayloadLayout([vocabulary.token_bytes]).unpack(
        encoded.toArrow()["tokens"]
    )
    assert (unknown, end) == (UNKNOWN, END) and sorted(tokens) == list(
        range(2, 2 + len(counts))
    )
    token_counts = vocabulary.counts[
        np.searchsorted(vocabulary.firsts, tokens, "right") - 1
    ]
    assert token_counts.tolist() == list(counts.values()) and vocabulary.counts[
        END
    ] == len(EDGE_CASE_ROWS)
    assert (
        (np.array(tokens) >= vocabulary.first_rarer_than(5)) == (token_counts < 5)
    ).all()
