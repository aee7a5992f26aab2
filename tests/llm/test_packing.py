import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pickwise.llm import queries
from pickwise.llm.packing import Capacity, best_fit, pack_documents, packed_sequences
from pickwise.llm.tokens import TextEncoder
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_df, read_tokenizer_json

FRAGMENTS = [
    *" \n\t\r\x1c\x85   　aZ7.,!é×ɏЯí😀中",
    "  ",
    "'s",
    "'",
    "ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return TextEncoder(read_tokenizer_json(request.param)), Tokenizer.from_str(
        read_tokenizer_json(request.param)
    )


def reference_pieces(tokenizer, rows, max_length=1024):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -max_length)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_sequences(pieces, capacity=Capacity()):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        lengths = np.array([piece["length"] for piece in sequence_pieces])
        assert (
            [lengths.sum(), len(lengths), lengths @ lengths] <= capacity.limits
        ).all()
    return sequences


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_uses_weights_to_select_among_feasible_sequences(rule):
    def assign_sequences(**capacity_kwargs):
        return best_fit(
            np.array([7, 4, 1, 3, 1]), Capacity(10, rule=rule, **capacity_kwargs)
        )[0].tolist()

    assert assign_sequences() == [0, 1, 0, 1, 0]
    assert assign_sequences(documents=2) == [0, 1, 0, 1, 4]
    assert assign_sequences(attention=49) == [0, 1, 1, 1, 1]
    assert best_fit(np.array([8, 3, 3, 1]), Capacity(10, weights=(0, 1, 0), rule=rule))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert best_fit(np.array([8, 3, 3, 1]), Capacity(10, weights=(1, 0, 0), rule=rule))[
        0
    ].tolist() == [0, 1, 1, 0]


@pytest.mark.parametrize(
    "capacity",
    [Capacity(), Capacity(512, documents=3, attention=300**2, rule="dot_product")],
)
def test_packs_edge_cases_within_capacity_without_losing_tokens(
    spark, tokenizer, capacity
):
    packed_df = pack_documents(
        make_df(spark, EDGE_CASE_ROWS), capacity=capacity, pool_bytes=300_000
    )
    pieces = collect_dicts(packed_df)
    expected = reference_pieces(tokenizer, EDGE_CASE_ROWS, capacity.longest_piece)
    assert_same_rows([tuple(piece.values())[:5] for piece in pieces], expected)
    expected_sequences = {
        sequence_id: b"".join(piece["ids"] for piece in sequence_pieces)
        for sequence_id, sequence_pieces in validate_sequences(pieces, capacity).items()
    }
    assert (
        dict(collect_tuples(packed_sequences(packed_df).select("sequence_id", "ids")))
        == expected_sequences
    )


def test_empty_input_returns_no_pieces_and_invalid_capacity_raises(spark):
    assert collect_tuples(pack_documents(make_df(spark, []))) == []
    with pytest.raises(ValueError, match="positive"):
        Capacity(documents=0)


def test_sequence_count_is_near_optimal_on_sample_documents(
    spark, tokenizer, small_dir
):
    pieces = collect_dicts(queries.packed_pieces(spark, small_dir))
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(tokenizer, rows)
    ]
    assert_same_rows([tuple(piece.values())[:5] for piece in pieces], expected)
    assert len(validate_sequences(pieces)) <= 1.005 * math.ceil(
        sum(piece["length"] for piece in pieces) / 1024
    )


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_matches_exhaustive_search(rule):
    capacity = Capacity(
        tokens=64, documents=4, attention=2048, weights=(1, 0.5, 0.25), rule=rule
    )
    lengths = np.random.default_rng(5).integers(1, 46, 400).tolist()
    residuals = {}
    expected = []

    def compute_cost(residual, demand):
        scaled_residual = residual / capacity.limits
        scaled_demand = demand / capacity.limits
        return sum(
            capacity.weights
            * (
                (scaled_residual - scaled_demand) ** 2
                if rule == "residual_norm"
                else scaled_residual * scaled_demand
            )
        )

    for piece_index, length in enumerate(lengths):
        demand = np.array([length, 1, length**2])
        candidates = [
            (compute_cost(residual, demand), sequence_id)
            for sequence_id, residual in residuals.items()
            if all(residual >= demand)
        ]
        _, best_id = min(candidates, default=(0, piece_index))
        residual = residuals.get(best_id, capacity.limits)
        expected.append((best_id, 64 - residual[0]))
        residuals[best_id] = residual - demand
    assert list(zip(*best_fit(np.array(lengths), capacity))) == expected
