import itertools
import math

import pytest
from pickwise.model.settings import FULL_GRID, ParameterGrid
from pickwise.queries import runs, training
from tests.helpers import collect_dicts, stop

SMALL_GRID = ParameterGrid(
    {
        "learning_rate": [1e-6, 3e-3, 1e-5],
        "embedding_size": [8],
        "graph_layers": [[8]],
        "dense_layers": [[8]],
    }
)


def test_grid_points_follow_cartesian_product_order():
    points = [
        tuple(FULL_GRID.point(point_no).values()) for point_no in range(FULL_GRID.size)
    ]
    assert len(points) == 10_752 and points == list(
        itertools.product(*FULL_GRID.values.values())
    )


def validate_trials(rows):
    """Check the trials' grid points, hyperparameters and ``is_best`` flag, and return them sorted by trial number."""
    trials = sorted(rows, key=lambda trial: trial["trial_no"])
    assert (
        len({trial["point_no"] for trial in trials})
        == len(trials)
        == trials[-1]["trial_no"]
    )
    assert all(
        FULL_GRID.point(trial["point_no"]).items() <= trial.items() for trial in trials
    )
    assert [trial for trial in trials if trial["is_best"]] == [
        min(trials, key=lambda trial: trial["val_loss"])
    ]
    return trials


def test_grid_search_finds_model_with_low_validation_loss(spark, large_dir):
    rows = collect_dicts(training.sweep_grid_search(spark, large_dir))
    (best,) = [row for row in rows if row["is_best"]]
    assert (
        len({(row["weight_decay"], row["is_symmetric"]) for row in rows})
        == len(rows)
        == 4
    )
    assert (
        best["train_examples"] >= 20_000
        and best["val_loss"] == min(row["val_loss"] for row in rows) < 0.67
    )


def test_random_search_finds_model_with_low_validation_loss(spark, large_dir):
    trials = validate_trials(
        collect_dicts(training.sweep_random_search(spark, large_dir))
    )
    assert len(trials) == 4 and min(trial["val_loss"] for trial in trials) < 0.69
