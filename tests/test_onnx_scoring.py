"""Tests for ONNX scoring with exported networks and a manually encoded linear model with synthetic hero strengths."""

import math

import numpy as np
import pytest

from pickwise.cli import main
from pickwise.model.network import Architecture, Network, sigmoid
from pickwise.model.onnx_file import to_onnx
from pickwise.operators import onnx_scoring
from pickwise.plans import portable
from pickwise.queries import inputs
from pickwise.sources.registry import ModelRegistry
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    make_df,
    served,
    read_table_rows,
    collect_tuples,
)

onnxruntime = pytest.importorskip("onnxruntime")

STRENGTHS = np.random.default_rng(1).normal(0, 0.3, 139).astype("<f4")
SIGNS = np.array([1] * 5 + [-1] * 5, "<f4")

# ONNX tensor element type codes.
FLOAT, INT32 = 1, 6


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_message(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values are integers, strings or nested messages."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number * 8) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number * 8 + 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def node(operator, output, *operands):
    return 1, encode_message(
        *((1, name) for name in operands), (2, output), (4, operator)
    )


def encode_initializer(name, values):
    return 5, encode_message(
        (1, len(values)), (2, FLOAT), (8, name), (9, values.tobytes())
    )


def tensor(name, element_type):
    return encode_message(
        (1, name), (2, encode_message((1, encode_message((1, element_type)))))
    )


@pytest.fixture
def model_file(tmp_path):
    graph = encode_message(
        node("Gather", "slots", "strengths", "picks"),
        node("MatMul", "logits", "slots", "signs"),
        node("Sigmoid", onnx_scoring.PROBABILITY_OUTPUT, "logits"),
        (2, "linear"),
        encode_initializer("strengths", STRENGTHS),
        encode_initializer("signs", SIGNS),
        (11, tensor("picks", INT32)),
        (12, tensor(onnx_scoring.PROBABILITY_OUTPUT, FLOAT)),
    )
    ir_version = (1, 7)
    opset_import = (8, encode_message((2, 14)))
    (tmp_path / "model.onnx").write_bytes(
        encode_message(ir_version, (7, graph), opset_import)
    )
    return tmp_path / "model.onnx"


def test_score_onnx_returns_probability_for_each_scorable_match(
    spark, awkward_dir, model_file, tmp_path
):
    def predict(draft):
        return 1 / (1 + math.exp(-float(STRENGTHS[draft] @ SIGNS))) if draft else None

    feed_path = f"{awkward_dir}/match_feed.parquet"
    scores_path = f"{tmp_path}/scores.parquet"
    main(
        ["score-onnx", str(model_file), "--feed", feed_path, "--save-to", scores_path],
        spark,
    )
    expected = [
        (row["match_id"], predict(by_hand.scorable_draft(row)))
        for row in by_hand.read_latest_matches(awkward_dir)
    ]
    # The ONNX model computes in single precision.
    assert_same_rows(
        [tuple(row.values()) for row in read_table_rows(tmp_path, "scores")],
        expected,
        tolerance=1e-6,
    )


def test_rejects_model_too_large_to_broadcast(spark, tiny_dir, model_file, monkeypatch):
    monkeypatch.setattr(onnx_scoring, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100 bytes"):
        onnx_scoring.with_onnx_probability(inputs.drafts(spark, tiny_dir), model_file)


def test_exported_model_runs_standalone_on_single_draft_and_batch(
    spark, tiny_dir, tmp_path
):
    main(["export-onnx", "--models", tiny_dir, "--output", str(tmp_path)], spark)
    drafts = np.random.default_rng(2).integers(0, 139, (7, 10), np.int32)
    for model_ref, reference_network in by_hand.ReferenceNetwork.all_in(
        tiny_dir
    ).items():
        (file,) = (tmp_path / f"model_ref={model_ref.replace(':', '%3A')}").iterdir()
        assert file.name == "model.onnx" and file.read_bytes().endswith(
            encode_message((8, encode_message((2, 14))))
        )
        session = onnxruntime.InferenceSession(file)
        for batch in (drafts[:1], drafts):
            (probabilities,) = session.run(
                ["output_win_probability"], {"feature_hero_picks": batch}
            )
            assert probabilities.dtype == np.float32 and probabilities.shape == (
                len(batch),
            )
            assert probabilities == pytest.approx(
                [reference_network.win_probability(draft) for draft in batch], rel=1e-4
            )


def test_near_zero_probability_retains_precision():
    architecture = Architecture(2, (2,), (2,), is_symmetric=False)
    network = Network(architecture, np.zeros(architecture.size))
    drafts = np.zeros((1, 10), np.int32)
    network.tensors["output.bias"][:] = -40
    (probabilities,) = onnxruntime.InferenceSession(to_onnx(network)).run(
        None, {"feature_hero_picks": drafts}
    )
    assert probabilities / sigmoid(network.logits(drafts)) == pytest.approx(
        [1], rel=1e-4
    )


def test_scores_external_models_and_exports_with_special_character_names(
    spark, tiny_dir, model_file, tmp_path
):
    registry = ModelRegistry(spark, tmp_path / "models")
    export_dir = tmp_path / "exported"
    matches_df = make_df(spark, "match_feed", [served(1)])
    assert collect_tuples(portable.score_from_files(matches_df, export_dir)) == []
    registry.export("../ü 100%", ModelRegistry(spark, tiny_dir).load("model:v2"))
    portable.export_all(registry, export_dir)
    (export_dir / "model_ref=linear").mkdir()
    (export_dir / "model_ref=linear/model.onnx").write_bytes(model_file.read_bytes())
    network_probability = by_hand.ReferenceNetwork.all_in(tiny_dir)[
        "model:v2"
    ].win_probability(list(range(1, 11)))
    expected = [
        ("../ü 100%", 1, network_probability),
        ("linear", 1, float(sigmoid(STRENGTHS[1:11] @ SIGNS))),
    ]
    assert_same_rows(
        collect_tuples(portable.score_from_files(matches_df, export_dir)),
        expected,
        tolerance=1e-5,
    )
