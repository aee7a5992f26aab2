"""CLI jobs for model training and hyperparameter tuning."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pickwise.cli.options import (
    CommandAdder,
    Options,
    add_dataclass_options,
    read_feed,
    dataclass_from_options,
)
from pickwise.functions import filters
from pickwise.functions.splits import SPLITS
from pickwise.model.search import METHODS
from pickwise.model.settings import FULL_GRID, ParameterGrid, RunSettings, EarlyStopping
from pickwise.operators import matches
from pickwise.plans import backtest, refresh, train, train_linear
from pickwise.plans.cross_validate import cross_validate
from pickwise.plans.sweep import Sweep
from pickwise.predictor import WinPredictor
from pickwise.sources.datasets import read_examples
from pickwise.sources.registry import ModelRegistry


def add_commands(add_command: CommandAdder) -> None:
    train_parser = add_command("train", _train, "dataset", "models")
    train_parser.add_argument(
        "--log-outputs", action="store_true", help="record every check's predictions"
    )
    train_parser.add_argument(
        "--log-embeddings",
        action="store_true",
        help="record the hero vectors at every check",
    )
    train_parser.add_argument(
        "--log-histograms",
        nargs="+",
        choices=SPLITS,
        default=(),
        help="splits to histogram",
    )
    train_parser.add_argument(
        "--run-name", help="a name to record with the run's settings"
    )
    finetune_parser = add_command("finetune", _finetune, "feed", "models")
    finetune_parser.add_argument(
        "--model-ref", required=True, help="the saved model to start from"
    )
    for sub, patch in (
        (train_parser, filters.TRAINING_PATCH),
        (finetune_parser, filters.NEWEST_PATCH),
    ):
        sub.add_argument("--patch", choices=filters.PATCHES, default=patch)
        sub.add_argument("--minimum-rank", type=int, default=filters.TRAINING_MIN_RANK)
        sub.add_argument(
            "--run-id",
            type=int,
            help="an id for the run; a stopped run with this id goes on",
        )
        sub.add_argument(
            "--publish-as",
            metavar="NAME",
            help="export the checkpoints as the next versions, NAME:vN",
        )
    backtest_parser = add_command(
        "backtest", _backtest, "feed", "models", returns_df=True
    )
    backtest_parser.add_argument(
        "run_dates", type=date.fromisoformat, nargs="+", metavar="YYYY-MM-DD"
    )
    cv_parser = add_command(
        "cross-validate", _cross_validate, "dataset", "output", returns_df=True
    )
    cv_parser.add_argument("--folds", type=int, default=3)
    for sub in (
        train_parser,
        finetune_parser,
        backtest_parser,
        cv_parser,
        add_command("refresh", _refresh, "feed", "output", returns_df=True),
    ):
        add_dataclass_options(
            sub, train.FINETUNE_SETTINGS if sub is finetune_parser else RunSettings()
        )
        add_dataclass_options(sub, EarlyStopping())

    sub = add_command(
        "train-linear", _train_linear, "dataset", "models", returns_df=True
    )
    sub.add_argument(
        "--model-ref", default="linear", help="what to save the best model as"
    )
    sub.add_argument(
        "--weight-decay", type=float, nargs="+", default=[RunSettings.weight_decay]
    )
    sub = add_command(
        "train-sparse", _train_sparse, "dataset", "models", returns_df=True
    )
    sub.add_argument(
        "--model-ref", default="sparse", help="what to save the best model as"
    )
    sub.add_argument("--penalty", type=float, nargs="+", required=True)
    sub.add_argument(
        "--l1-ratio",
        type=float,
        nargs="+",
        default=[1.0],
        help="the share of the absolute weights",
    )

    start_parser = add_command("sweep-start", _start_sweep, "dataset", "models")
    start_parser.add_argument("--method", choices=METHODS, default="random")
    start_parser.add_argument("--name")
    start_parser.add_argument("--seed", type=int, default=RunSettings.seed)
    start_parser.add_argument(
        "--grid",
        type=json.loads,
        default=FULL_GRID.values,
        help='as JSON: {"setting": [values]}',
    )
    start_parser.add_argument(
        "--count", type=int, default=0, help="trials to run right away"
    )
    start_parser.add_argument(
        "--workers",
        type=int,
        default=1,
        help="applications that may continue the sweep at once",
    )
    add_dataclass_options(start_parser, EarlyStopping())
    continue_parser = add_command(
        "sweep-continue", _continue_sweep, "models", returns_df=True
    )
    continue_parser.add_argument("sweep_id", type=int)
    continue_parser.add_argument("count", type=int, help="trials to run")
    continue_parser.add_argument(
        "--worker", type=int, default=0, help="this application's number, from 0"
    )
    for sub in (start_parser, continue_parser):
        sub.add_argument(
            "--parallel",
            type=int,
            default=4,
            help="trials that share each pass over the examples",
        )


def _train(spark: SparkSession, options: Options) -> dict:
    """Train a network with early stopping and export its best checkpoints."""
    result = train.train(
        ModelRegistry(spark, options.models),
        options.dataset,
        dataclass_from_options(options, RunSettings),
        dataclass_from_options(options, EarlyStopping),
        filters.training_filter(options.minimum_rank, options.patch),
        run_id=options.run_id,
        log_outputs=options.log_outputs,
        log_embeddings=options.log_embeddings,
        name=options.run_name,
        histogram_splits=options.log_histograms,
        publish_as=options.publish_as,
    )
    return _summarize_training_run(result.run)


def _finetune(spark: SparkSession, options: Options) -> dict:
    """Fine-tune a saved network on the feed's matches from one patch."""
    registry = ModelRegistry(spark, options.models)
    result = train.finetune(
        registry,
        registry.load(options.model_ref),
        matches.build_feed_examples(read_feed(spark, options), filters.valid_draft()),
        options.feed,
        dataclass_from_options(options, RunSettings),
        dataclass_from_options(options, EarlyStopping),
        filters.training_filter(options.minimum_rank, options.patch),
        options.run_id,
        options.publish_as,
    )
    return _summarize_training_run(result.run)


def _backtest(spark: SparkSession, options: Options) -> DataFrame:
    """Train on the feed as of each run date and evaluate each model on subsequent matches."""
    registry = ModelRegistry(spark, options.models)
    feed_df = read_feed(spark, options)
    training_args = dataclass_from_options(
        options, RunSettings
    ), dataclass_from_options(options, EarlyStopping)
    return backtest.backtest_training(
        registry, feed_df, options.feed, options.run_dates, *training_args
    )


def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Collect, compact, train and score the held-out matches; a restart skips completed stages."""
    training_args = dataclass_from_options(
        options, RunSettings
    ), dataclass_from_options(options, EarlyStopping)
    return refresh.refresh(read_feed(spark, options), options.output, *training_args)


def _train_linear(spark: SparkSession, options: Options) -> DataFrame:
    """Fit a linear model for each weight decay value and save the best."""
    examples = read_examples(spark, options.dataset)
    return train_linear.tune(
        ModelRegistry(spark, options.models),
        options.model_ref,
        examples,
        options.weight_decay,
    )


def _train_sparse(spark: SparkSession, options: Options) -> DataFrame:
    """Grid-search sparse linear models over penalties and L1 ratios, and save the best."""
    registry = ModelRegistry(spark, options.models)
    examples = read_examples(spark, options.dataset)
    return train_linear.tune_sparse(
        registry, options.model_ref, examples, options.penalty, options.l1_ratio
    )


def _cross_validate(spark: SparkSession, options: Options) -> DataFrame:
    """Compute an out-of-fold win probability for every training example."""
    predictor = WinPredictor(
        **asdict(dataclass_from_options(options, RunSettings)),
        **asdict(dataclass_from_options(options, EarlyStopping)),
    )
    return cross_validate(
        read_examples(spark, options.dataset), options.output, predictor, options.folds
    )


def _start_sweep(spark: SparkSession, options: Options) -> dict:
    """Start a sweep over a hyperparameter grid."""
    search_args = (
        options.method,
        ParameterGrid(options.grid),
        options.seed,
        options.name,
        dataclass_from_options(options, EarlyStopping),
    )
    sweep = Sweep.start(
        ModelRegistry(spark, options.models),
        options.dataset,
        *search_args,
        workers=options.workers,
    )
    sweep.run(options.count, options.parallel)
    return {"sweep_id": sweep.sweep_id, "trials": sweep.trials}


def _continue_sweep(spark: SparkSession, options: Options) -> DataFrame:
    """Run more trials of an existing sweep."""
    sweep = Sweep(
        ModelRegistry(spark, options.models), options.sweep_id, options.worker
    )
    sweep.run(options.count, options.parallel)
    return sweep.results()


def _summarize_training_run(run: train.Run) -> dict:
    return {
        "run_id": run.run_id,
        "ended": run.end_reason,
        "val_loss": run.best.val_loss,
        "model_refs": run.model_refs,
    }
