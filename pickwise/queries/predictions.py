"""Reports on the validation predictions logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import predictions
from pickwise.queries import inputs
from pickwise.sources.tables import read_table

_VALIDATION_PASS_KEYS = ("run_id", "epoch_no")


def epoch_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation cross-entropy loss per run and epoch from the logged predictions."""
    return predictions.losses(
        _read_prediction_log(spark, data_dir), _VALIDATION_PASS_KEYS
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy and macro-averaged accuracy per run and epoch."""
    return predictions.quality(
        _read_prediction_log(spark, data_dir).where(predictions.is_valid_prediction()),
        _VALIDATION_PASS_KEYS,
    ).select(
        *_VALIDATION_PASS_KEYS,
        "true_radiant",
        "false_radiant",
        "true_dire",
        "false_dire",
        "accuracy",
        "macro_accuracy",
    )


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-bin histogram of predicted probabilities over [0, 1] per run and epoch."""
    return predictions.histogram(
        _read_prediction_log(spark, data_dir), _VALIDATION_PASS_KEYS
    )


def output_histogram_auto_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-bin histogram of each run's outputs over their observed range."""
    return predictions.auto_range_histogram(
        _read_prediction_log(spark, data_dir), ["run_id"]
    )


def prediction_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per run and epoch, with radiant wins as the positive class."""
    return predictions.auc(
        _read_prediction_log(spark, data_dir).where(predictions.is_valid_prediction()),
        _VALIDATION_PASS_KEYS,
    )


def calibration_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed win rates per rank band, using each run's last validation pass."""
    valid_df = predictions.get_last_epoch_predictions(
        _read_prediction_log(spark, data_dir)
    ).where(predictions.is_valid_prediction())
    return predictions.compute_calibration(valid_df, inputs.matches(spark, data_dir))


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
