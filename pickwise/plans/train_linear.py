"""Jobs that fit and save linear win models. Input examples have ``split``, ``draft`` and ``label`` columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product, starmap

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pickwise.functions.times import utc_now
from pickwise.game import NUM_HEROES
from pickwise.model.adam import Adam
from pickwise.model.elastic_net import ElasticNet, fit_elastic_nets
from pickwise.model.linear import LinearModel, fit_linear, compute_loss_stats
from pickwise.model.settings import RunSettings
from pickwise.operators.joins import with_patch
from pickwise.plans.train import new_id, publish_epochs
from pickwise.session import cached, create_local_df
from pickwise.sources.registry import ModelRegistry
from pickwise.sources.tables import overwrite_owner_rows


def tune(
    registry: ModelRegistry,
    model_ref: str,
    examples: DataFrame,
    decays: Sequence[float] = (RunSettings.weight_decay,),
) -> DataFrame:
    """Fit one model per weight decay and save the one with the lowest validation loss (the larger decay on ties).

    Returns one row per decay, with ``weights`` ordered by hero ID starting at 1.
    """
    with cached(_grouped(examples, "split")) as cached_examples:
        fitted_models = fit_linear(
            cached_examples, [("train", decay) for decay in decays]
        )
        val_stats = compute_loss_stats(
            cached_examples, [("val", model.weights) for model in fitted_models]
        )
    models = [
        replace(model, val_loss=stats.known_loss)
        for model, stats in zip(fitted_models, val_stats)
    ]
    best_model = min(
        models,
        key=lambda model: (
            math.inf if model.val_loss is None else model.val_loss,
            -model.weight_decay,
        ),
    )
    registry.export_linear(model_ref, best_model)
    report_rows = (
        {
            "weight_decay": model.weight_decay,
            "weights": model.weights[1:],
            "train_examples": model.examples,
            "val_examples": stats.examples,
            "val_loss": model.val_loss,
            "is_best": model is best_model,
        }
        for model, stats in zip(models, val_stats)
    )
    schema = (
        "weight_decay double, weights array<double>, train_examples bigint, val_examples bigint, val_loss double, "
        "is_best boolean"
    )
    return create_local_df(registry.spark, report_rows, schema)


def tune_sparse(
    registry: ModelRegistry,
    model_ref: str,
    examples: DataFrame,
    penalties: Sequence[float],
    l1_ratios: Sequence[float],
) -> DataFrame:
    """Grid search elastic nets over penalties and L1 ratios, and save the model with the lowest validation loss.

    Ties (e.g. with no validation examples) are broken by the larger penalty, then the larger L1 ratio. The weights and
    loss of every combination are written to the registry's ``linear_paths`` table and returned.
    """
    param_grid = sorted(
        set(starmap(ElasticNet, product(penalties, l1_ratios))), reverse=True
    )
    if not param_grid:
        raise ValueError("give at least one penalty and one ratio")
    with cached(_grouped(examples, "split")) as cached_examples:
        fitted_models = fit_elastic_nets(cached_examples, "train", param_grid)
        val_stats = compute_loss_stats(
            cached_examples, [("val", model.weights) for model in fitted_models]
        )
    models = [
        replace(model, val_loss=stats.known_loss)
        for model, stats in zip(fitted_models, val_stats)
    ]
    best_model = min(models, key=lambda model: model.val_loss or 0)
    regularization_path = (
        {
            "model_ref": model_ref,
            **asdict(params),
            "weights": model.weights[1:],
            "nonzero_weights": np.count_nonzero(model.weights),
            "train_examples": model.examples,
            "val_examples": stats.examples,
            "val_loss": model.val_loss,
            "is_best": model is best_model,
        }
        for params, model, stats in zip(param_grid, models, val_stats)
    )
    overwrite_owner_rows(
        registry.folder, "linear_paths", model_ref, regularization_path
    )
    registry.export_linear(model_ref, best_model)
    return (
        registry.table("linear_paths")
        .where(col("model_ref") == model_ref)
        .drop("model_ref")
    )


def fit_per_patch(
    registry: ModelRegistry,
    examples: DataFrame,
    patches: DataFrame,
    weight_decay: float = RunSettings.weight_decay,
) -> DataFrame:
    """Fit one model per patch, sharing passes over the data, and save each as ``linear:<patch name>``.

    Returns one row per patch and hero, omitting patches with no examples.
    """
    patch_names = [row["patch_name"] for row in patches.select("patch_name").collect()]
    with cached(
        _grouped(with_patch(examples, patches), "patch_name")
    ) as cached_examples:
        fitted_models = zip(
            patch_names,
            fit_linear(cached_examples, [(name, weight_decay) for name in patch_names]),
        )
    models: dict[str, LinearModel] = {
        name: model for name, model in fitted_models if model.examples
    }
    for name, model in models.items():
        registry.export_linear(f"linear:{name}", model)
    report_rows = (
        {"patch_name": name, "examples": model.examples, **hero}
        for name, model in models.items()
        for hero in model.heroes()
    )
    schema = "patch_name string, hero_id bigint, examples bigint, picks bigint, weight double"
    return create_local_df(registry.spark, report_rows, schema)


def train_full_batch(
    registry: ModelRegistry,
    examples: DataFrame,
    epochs: int = 20,
    learning_rate: float = 0.03,
    weight_decay: float = RunSettings.weight_decay,
    run_id: int | None = None,
) -> DataFrame:
    """Train from zero weights with one full-batch Adam step per epoch and return each epoch's weights and losses.

    A single pass computes both an epoch's losses and the next gradient. A checkpoint is written after every epoch, so
    passing the ``run_id`` of an interrupted run resumes it and produces the same result.
    """
    run_id = new_id() if run_id is None else run_id
    checkpoint_folder = registry.folder / "checkpoints"
    file_name = f"{run_id}.json"
    checkpoint = checkpoint_folder.read_json(file_name)
    hyperparams = [learning_rate, weight_decay]
    if checkpoint and checkpoint["rates"] != hyperparams:
        raise ValueError(
            f"run {run_id} was started with the learning rate and weight decay {checkpoint['rates']}"
        )
    optimizer = (
        Adam(np.array(checkpoint["state"]))
        if checkpoint
        else Adam.starting_at(np.zeros(NUM_HEROES))
    )
    history = checkpoint["epochs"] if checkpoint else []

    with cached(_grouped(examples, "split")) as cached_examples:
        (train_stats,) = compute_loss_stats(
            cached_examples, [("train", optimizer.parameters)]
        )
        while train_stats.examples and len(history) < epochs:
            optimizer.step(train_stats.gradient, learning_rate, weight_decay)
            train_stats, val_stats = compute_loss_stats(
                cached_examples,
                [("train", optimizer.parameters), ("val", optimizer.parameters)],
            )
            history.append(
                {
                    "epoch_no": len(history),
                    "weights": optimizer.parameters[1:].tolist(),
                    "train_loss": train_stats.known_loss,
                    "val_loss": val_stats.known_loss,
                    "logged_at": utc_now().isoformat(),
                }
            )
            publish_epochs(registry, run_id, history)
            checkpoint_folder.write_json(
                file_name,
                {
                    "rates": hyperparams,
                    "state": optimizer.state.tolist(),
                    "epochs": history,
                },
            )
    return create_local_df(
        registry.spark,
        history,
        "epoch_no int, weights array<double>, train_loss double, val_loss double",
    )


def _grouped(examples: DataFrame, group_column: str) -> DataFrame:
    """Select only the training columns and rebalance the much smaller result into fewer, evenly sized partitions."""
    return examples.select(col(group_column).alias("group"), "draft", "label").hint(
        "rebalance"
    )
