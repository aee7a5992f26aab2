from dataclasses import asdict

import numpy as np
import pytest
from pickwise.model.network import Architecture, Network, sigmoid, summed_cross_entropy
from pickwise.model.passes import sum_over_partitions
from pickwise.sources.registry import ModelRegistry
from pickwise.sources.tables import overwrite_owner_rows
from tests.by_hand import ReferenceNetwork

ARCHITECTURES = [
    Architecture(4, (5, 3), (4, 2), num_heroes=12),
    Architecture(
        3, (4,), (3,), is_symmetric=False, teammate_connections=False, num_heroes=12
    ),
    Architecture(3, (2, 4, 3), (3,), opponent_connections=False, num_heroes=12),
    Architecture(
        2,
        (3, 3),
        (4,),
        teammate_connections=False,
        opponent_connections=False,
        num_heroes=12,
    ),
]
DRAFTS = np.random.default_rng(0).integers(0, 12, (7, 10))
LABELS = np.array([1.0, 0, 0, 1, 1, 0, 1])


def random_network(architecture):
    network = Network(
        architecture, np.random.default_rng(1).normal(0.2, 0.5, architecture.size)
    )
    network.tensors["embedding"][0] = 0
    return network


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_batch_scoring_matches_reference_network(architecture):
    network = random_network(architecture)
    reference = ReferenceNetwork(asdict(architecture), network.tensors)
    assert sigmoid(network.logits(DRAFTS)) == pytest.approx(
        list(map(reference.win_probability, DRAFTS)), abs=1e-12
    )


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_gradient_equals_finite_differences(architecture):
    network = random_network(architecture)

    def loss(parameters):
        return summed_cross_entropy(
            Network(architecture, parameters).logits(DRAFTS), LABELS
        ) / len(LABELS)

    steps = 1e-6 * np.eye(architecture.size)
    expected = np.array(
        [
            (loss(network.parameters + step) - loss(network.parameters - step)) / 2e-6
            for step in steps
        ]
    )
    architecture.tensors(expected)["embedding"][0] = 0

    total_loss, gradient = network.gradient(DRAFTS, LABELS)
    assert total_loss / len(LABELS) == pytest.approx(loss(network.parameters))
    assert np.abs(architecture.tensors(gradient)["embedding"]).max() > 1e-4
    assert gradient / len(LABELS) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("fan_in", [2, 32])
def test_sum_over_partitions_is_independent_of_fan_in(spark, fan_in):
    def summarize(batches):
        for batch in batches:
            for value in batch["id"].to_pylist():
                yield value % 2, np.array([value, 1])

    sums = sum_over_partitions(spark.range(0, 10, numPartitions=12), summarize, fan_in)
    assert {key: vector.tolist() for key, vector in sums.items()} == {
        0: [20, 5],
        1: [25, 5],
    }


def test_model_export_and_load_round_trip(spark, tmp_path):
    registry = ModelRegistry(spark, tmp_path)
    network = random_network(ARCHITECTURES[1])
    registry.export("small/model:v7", network)
    loaded = registry.load("small/model:v7")
    assert loaded.architecture == network.architecture
    assert np.array_equal(loaded.parameters, network.parameters.astype(np.float32))
    with pytest.raises(KeyError, match="no model"):
        registry.load("model:v8")


def test_load_rejects_tensors_that_do_not_match_architecture(spark, tmp_path):
    registry = ModelRegistry(spark, tmp_path)
    registry.export("model", random_network(ARCHITECTURES[0]))
    overwrite_owner_rows(
        registry.folder,
        "saved_models",
        "model",
        [{"model_ref": "model", **asdict(ARCHITECTURES[1])}],
    )
    with pytest.raises(ValueError, match="don't fit"):
        registry.load("model")
