"""Reports on training runs and hyperparameter sweeps. These also accept the training jobs' output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pickwise.model.settings import CONFIG_KEYS
from pickwise.operators import runs, sweeps
from pickwise.sources.tables import read_table


def resolve_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's config into typed columns, supporting both config formats and applying defaults."""
    status = when(~col("config_readable"), "unreadable").when(
        col("artifact_id").isNull(), "no_dataset"
    )
    resolved_df = runs.with_settings(_read_runs(spark, data_dir))
    return resolved_df.select(
        "run_id", status.otherwise("ok").alias("status"), *CONFIG_KEYS
    )


def early_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's early stopping epoch, best loss up to that point and number of later validation checks."""
    return runs.stop_verdicts(_read_metrics(spark, data_dir)).drop(
        "checks", "last_epoch"
    )


def best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three checkpoints with the lowest validation loss for each run."""
    return runs.top_checks(_read_metrics(spark, data_dir))


def sweep_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hyperparameter grid with the run count and best loss for each point."""
    return sweeps.compute_grid_coverage(
        _read_runs(spark, data_dir), _read_metrics(spark, data_dir)
    )


def sweep_pending_points(
    spark: SparkSession, data_dir: str, trials: int = 100
) -> DataFrame:
    """Return the next grid points to run for each sweep, up to ``trials`` per sweep."""
    return sweeps.find_pending_points(_read_runs(spark, data_dir), trials)


def sweep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs in each sweep by their best validation loss."""
    return sweeps.build_leaderboard(
        _read_runs(spark, data_dir), _read_metrics(spark, data_dir)
    )


def sweep_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the runs' best validation losses by swept hyperparameter and value."""
    return sweeps.compute_parameter_effects(
        _read_runs(spark, data_dir), _read_metrics(spark, data_dir)
    )


def sweep_early_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay successive halving per sweep to find where each run stops, promoting the top third at each rung."""
    return sweeps.replay_successive_halving(
        _read_runs(spark, data_dir), _read_metrics(spark, data_dir)
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_metrics")
