"""Training jobs that run with default settings on the given tables.

Models, checkpoints and logs go to a new directory under ``spark.checkpoint.dir``; the jobs in ``plans`` take a
caller-provided registry instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pickwise.functions import filters
from pickwise.model.settings import FULL_GRID, ParameterGrid, RunSettings
from pickwise.operators import embeddings, predictions, requests
from pickwise.operators.matches import build_feed_examples
from pickwise.operators.runs import with_settings
from pickwise.operators.scoring import with_win_probability, score_with_all_models
from pickwise.plans import train_linear
from pickwise.plans.backtest import backtest_training
from pickwise.plans.cross_validate import cross_validate
from pickwise.plans.refresh import refresh
from pickwise.plans.sweep import Sweep
from pickwise.plans.train import finetune, train
from pickwise.queries.scoring import MAIN_MODEL
from pickwise.session import new_scratch_path
from pickwise.sources.datasets import read_examples
from pickwise.sources.registry import ModelRegistry
from pickwise.sources.tables import read_table, table_path

DECAY_BY_SYMMETRY = ParameterGrid(
    {name: FULL_GRID.values[name] for name in ("weight_decay", "is_symmetric")}
)
LINEAR_DECAYS = (1e-2, 1e-3, 1e-4, 1e-5)
SPARSE_PENALTIES = (1e-2, 3e-3, 1e-3, 3e-4, 1e-4)
L1_RATIOS = (0.5, 1.0)
RUN_DATES = (date(2022, 12, 1), date(2023, 2, 1), date(2023, 4, 1))

_INITIAL_TRIALS = 3
_PREDICTION_COLUMNS = ("match_id", "label", "win_probability", "swapped_probability")
_TRIAL_COLUMNS = (
    "trial_no",
    "point_no",
    *FULL_GRID.values,
    "checks",
    "val_loss",
    "is_best",
)


def train_win_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network with early stopping and score the validation split with the exported best checkpoint."""
    result = train(_create_registry(spark), _dataset_path(data_dir))
    best = result.run.best
    scored_df = result.scored("val").select(*_PREDICTION_COLUMNS)
    return scored_df.withColumns(
        {"best_epoch": lit(best.epoch_no), "val_loss": lit(best.val_loss)}
    )


def validation_output_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network with prediction logging and return a probability histogram for each validation check."""
    registry = _create_registry(spark)
    train(registry, _dataset_path(data_dir), log_outputs=True)
    return predictions.histogram(registry.table("prediction_log"), ["epoch_no"])


def hero_vector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network with embedding logging and report how much each hero's embedding drifts during training."""
    registry = _create_registry(spark)
    result = train(registry, _dataset_path(data_dir), log_embeddings=True)
    return embeddings.drift(
        registry.table("embedding_log"), result.data.split("train")
    ).drop("run_id")


def finetune_on_new_patch(
    spark: SparkSession, data_dir: str, model_ref: str = MAIN_MODEL
) -> DataFrame:
    """Fine-tune a saved network on the latest patch and score the validation split with the base and tuned models."""
    examples_df = build_feed_examples(
        read_table(spark, data_dir, "match_feed"), filters.valid_draft()
    )
    base_model = ModelRegistry(spark, data_dir).load(model_ref)
    patch_filter = filters.training_filter(patch=filters.NEWEST_PATCH)
    result = finetune(
        _create_registry(spark),
        base_model,
        examples_df,
        table_path(data_dir, "match_feed"),
        match_filter=patch_filter,
    )
    tuned_df = result.scored("val").withColumnRenamed(
        "win_probability", "tuned_probability"
    )
    comparison_df = with_win_probability(tuned_df, base_model).withColumnRenamed(
        "win_probability", "base_probability"
    )
    return comparison_df.select(
        "match_id",
        "label",
        "base_probability",
        "tuned_probability",
        "swapped_probability",
    )


def refresh_model_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, compact, train and export in one job, then score the held-out matches with the exported model."""
    return refresh(
        read_table(spark, data_dir, "match_feed"), new_scratch_path(spark, "refresh")
    )


def publish_model_versions(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = (1, 2)
) -> DataFrame:
    """Train and publish a new model version per seed, then validate all models and score the draft requests."""
    registry = _create_registry(spark)
    registry.copy_from(ModelRegistry(spark, data_dir))
    for seed in seeds:
        train(
            registry,
            _dataset_path(data_dir),
            RunSettings(seed=seed),
            publish_as="model",
        )

    models = registry.shelf()
    requests_df = requests.distinct_requests(
        read_table(spark, data_dir, "draft_requests")
    )
    responses_df = requests.score(
        requests.resolve(requests_df, read_table(spark, data_dir, "heroes"), models),
        models,
    )
    val_scores_df = score_with_all_models(
        read_examples(spark, _dataset_path(data_dir), ["val"]), models, ["radiant_win"]
    )
    versions_df = with_settings(
        registry.table("model_versions"), ["seed"]
    ).withColumnRenamed("val_loss", "logged_loss")
    return (
        registry.table("saved_models")
        .join(versions_df, "model_ref", "left")
        .join(predictions.losses(val_scores_df, ["model_ref"]), "model_ref", "left")
        .join(
            responses_df.groupBy("model_ref").agg(
                count("win_probability").alias("answered")
            ),
            "model_ref",
            "left",
        )
        .select(
            "model_ref",
            "seed",
            "epoch_no",
            "logged_loss",
            col("cross_entropy").alias("val_loss"),
            "answered",
        )
        .fillna(0, ["answered"])
    )


def backtest_scheduled_training(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Train on the feed as of each run date, and evaluate that model and the first one on subsequent matches."""
    feed_df = read_table(spark, data_dir, "match_feed")
    feed_path = table_path(data_dir, "match_feed")
    return backtest_training(
        _create_registry(spark), feed_df, feed_path, run_dates
    ).drop("model_ref")


def sweep_grid_search(
    spark: SparkSession, data_dir: str, grid: ParameterGrid = DECAY_BY_SYMMETRY
) -> DataFrame:
    """Train a network for every grid point and flag the one with the lowest validation loss."""
    sweep = Sweep.start(_create_registry(spark), _dataset_path(data_dir), "grid", grid)
    sweep.run(grid.size)
    return sweep.results().select(
        *grid.values, "train_examples", "val_examples", "val_loss", "is_best"
    )


def sweep_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two random search trials over the full grid, then resume the sweep by id for two more."""
    registry = _create_registry(spark)
    initial_sweep = Sweep.start(registry, _dataset_path(data_dir), "random")
    initial_sweep.run(2)
    resumed_sweep = Sweep(registry, initial_sweep.sweep_id)
    resumed_sweep.run(2)
    return resumed_sweep.results().select(*_TRIAL_COLUMNS)


def sweep_bayes_search(
    spark: SparkSession, data_dir: str, trials: int = 6
) -> DataFrame:
    """Run a Bayesian search over the full grid: three random trials, then each trial chosen from all prior losses."""
    sweep = Sweep.start(_create_registry(spark), _dataset_path(data_dir), "bayes")
    sweep.run(min(trials, _INITIAL_TRIALS), parallel=_INITIAL_TRIALS)
    sweep.run(trials - _INITIAL_TRIALS, parallel=1)
    return sweep.results().select(*_TRIAL_COLUMNS)


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear win model, and return its per-hero weights."""
    registry = _create_registry(spark)
    train_linear.tune(registry, "linear", read_examples(spark, _dataset_path(data_dir)))
    return registry.table("hero_weights").drop("model_ref")


def validate_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved linear model's loss and accuracy on the held-out splits, as a baseline for the networks."""
    registry = _create_registry(spark)
    train_linear.tune(registry, "linear", read_examples(spark, _dataset_path(data_dir)))
    holdout_df = read_examples(spark, _dataset_path(data_dir), splits=["val", "test"])
    scored_df = holdout_df.withColumn(
        "win_probability", registry.load_linear("linear").win_probability(col("draft"))
    )
    return predictions.quality(scored_df, ["split"]).select(
        "split",
        col("predictions").alias("examples"),
        "cross_entropy",
        "accuracy",
        "macro_accuracy",
    )


def train_linear_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear model reproducibly for twenty epochs and return its weights and losses per epoch."""
    return train_linear.train_full_batch(
        _create_registry(spark), read_examples(spark, _dataset_path(data_dir))
    )


def sweep_linear_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the linear model's weight decay by validation loss, and save the best model."""
    return train_linear.tune(
        _create_registry(spark),
        "linear",
        read_examples(spark, _dataset_path(data_dir)),
        LINEAR_DECAYS,
    )


def sweep_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net path to assess how sparse the hero weights can be; save the best model by validation loss."""
    examples_df = read_examples(spark, _dataset_path(data_dir))
    return train_linear.tune_sparse(
        _create_registry(spark), "sparse", examples_df, SPARSE_PENALTIES, L1_RATIOS
    )


def cross_validate_predictor(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Return an out-of-fold prediction for each training example, using saved and reloaded predictors."""
    return cross_validate(
        read_examples(spark, _dataset_path(data_dir)),
        new_scratch_path(spark, "predictors"),
        folds=folds,
    )


def train_patch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model per game patch to track hero strength over time."""
    feed_df = read_table(spark, data_dir, "match_feed")
    examples_df = build_feed_examples(
        feed_df, filters.min_rank(filters.TRAINING_MIN_RANK)
    ).where(col("split") == "train")
    return train_linear.fit_per_patch(
        _create_registry(spark),
        examples_df,
        read_table(spark, data_dir, "game_patches"),
    )


def _create_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_scratch_path(spark, "models"))


def _dataset_path(data_dir: str) -> str:
    return table_path(data_dir, "dataset_lines")
