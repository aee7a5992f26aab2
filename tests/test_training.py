import datetime as dt
import json
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.functions.filters import training_filter
from pickwise.model.advice import odds
from pickwise.model.settings import RunSettings
from pickwise.queries import predictions, runs, training
from pickwise.sources.tables import read_table
from tests import by_hand
from tests.helpers import collect_dicts, stop, collect_tuples

SMALL_SETTINGS = RunSettings(
    embedding_size=8, graph_layers=(8, 8), dense_layers=(8,), learning_rate=1e-3
)


def compute_mean_loss(rows, column="win_probability"):
    return by_hand.mean_loss((row[column], row["label"]) for row in rows)


def test_network_learns_to_predict_held_out_matches(spark, large_dir):
    rows = collect_dicts(training.train_win_network(spark, large_dir))
    assert len(rows) == len(by_hand.read_dataset_examples(large_dir, "val"))
    assert all(
        row["win_probability"] + row["swapped_probability"] == pytest.approx(1)
        for row in rows
    )
    assert compute_mean_loss(rows) == pytest.approx(rows[0]["val_loss"], abs=1e-9)
    assert compute_mean_loss(rows) < 0.65


def test_each_validation_epoch_logs_one_prediction_per_example(spark, awkward_dir):
    histogram_df = training.validation_output_histograms(spark, awkward_dir)
    epoch_totals = sorted(
        collect_tuples(
            histogram_df.groupBy("epoch_no").agg(F.count("*"), F.sum("predictions"))
        )
    )
    num_examples = len(by_hand.read_dataset_examples(awkward_dir, "val"))
    assert len(epoch_totals) >= 4 and epoch_totals == [
        (2 * i + 1, 10, num_examples) for i in range(len(epoch_totals))
    ]


def test_finetuned_model_outperforms_base_model_on_new_patch(spark, large_dir):
    rows = collect_dicts(training.finetune_on_new_patch(spark, large_dir))
    assert all(
        row["tuned_probability"] + row["swapped_probability"] == pytest.approx(1)
        for row in rows
    )
    assert (
        compute_mean_loss(rows, "tuned_probability")
        < compute_mean_loss(rows, "base_probability") - 0.002
    )


def test_picked_hero_embeddings_drift_during_training(spark, tiny_dir):
    rows = collect_dicts(training.hero_vector_drift(spark, tiny_dir))
    pick_counts = Counter(
        hero_id
        for draft, _ in by_hand.read_dataset_examples(tiny_dir, "train")
        for hero_id in draft
    )
    epochs = sorted({row["epoch_no"] for row in rows})
    assert (
        epochs == list(range(-1, 2 * len(epochs) - 1, 2))
        and len(rows) == 139 * len(epochs) >= 139 * 5
    )
    for epoch_no, hero_id, count, _, drift in (row.values() for row in rows):
        assert count == pick_counts[hero_id] and (
            drift is None if epoch_no < 0 else drift > 0 or hero_id == 0 or not count
        )


def test_refreshed_model_predicts_test_split(spark, large_dir):
    rows = collect_dicts(training.refresh_model_end_to_end(spark, large_dir))
    assert (
        rows[0]["collected"] > rows[0]["compacted"] > rows[0]["train_examples"] > 10_000
    )
    assert (
        all(row["match_id"] % 1000 > 900 for row in rows)
        and compute_mean_loss(rows) < 0.68
    )


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (training.train_win_network, 0),
        (training.validation_output_histograms, 0),
        (training.hero_vector_drift, 2 * 139),
        (training.finetune_on_new_patch, 0),
        (training.refresh_model_end_to_end, 0),
        (training.sweep_grid_search, 4),
        (training.sweep_random_search, 4),
        (training.sweep_bayes_search, 6),
        (training.backtest_scheduled_training, 3),
    ],
)
def test_training_handles_empty_input(spark, empty_dir, report, rows):
    assert len(collect_tuples(report(spark, empty_dir))) == rows
