"""Streaming job that evaluates early stopping on the losses logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pickwise.model.settings import EarlyStopping
from pickwise.operators.joins import filter_by_keys
from pickwise.operators.ordering import latest
from pickwise.operators.runs import stop_verdicts
from pickwise.schemas import TABLES
from pickwise.sources.parts import PartedTable, latest_by_key
from pickwise.streaming.chunks import append_idempotent, start


def epoch_table(spark: SparkSession, output: str) -> PartedTable:
    """Return the table of the latest metrics per run and epoch, maintained by ``track_verdicts``."""
    return PartedTable(
        spark, f"{output}/epochs", TABLES["run_metrics"], "run_id", _get_latest_metrics
    )


def verdict_table(spark: SparkSession, output: str) -> PartedTable:
    """Return the table of early-stopping verdicts, maintained by ``track_verdicts``."""
    schema = (
        "run_id bigint, checks bigint, last_epoch int, reason string, stop_epoch int"
    )
    merge_fn = latest_by_key("run_id", exists=col("checks").isNotNull())
    return PartedTable(spark, f"{output}/verdicts", schema, "run_id", merge_fn)


def track_verdicts(
    metrics: DataFrame,
    output: str,
    interval: str | None = None,
    patience: int = EarlyStopping.patience,
) -> StreamingQuery:
    """Track whether early stopping ends each run, and at which epoch.

    A late or corrected row can change any verdict, so every run in a micro-batch is re-evaluated. Epochs are stored
    in a table rather than in keyed state, where a very long run would have to fit in a single task.
    """
    epochs, verdicts = (
        get_table(metrics.sparkSession, output)
        for get_table in (epoch_table, verdict_table)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(epochs, _get_latest_metrics(batch_df), batch_id)
        recomputed = stop_verdicts(
            filter_by_keys(epochs.history(), batch_df, "run_id"), patience
        )
        verdict_updates = recomputed.join(
            batch_df.select("run_id").distinct(), "run_id", "right"
        )
        verdicts.append(
            verdict_updates.select(
                "run_id", "checks", "last_epoch", "reason", "stop_epoch"
            )
        )

    return start(
        metrics, metrics.writeStream.foreachBatch(process_batch), output, interval
    )


def _get_latest_metrics(metrics: DataFrame) -> DataFrame:
    return latest(metrics, ["run_id", "epoch_no"], "logged_at")
