"""Streaming job that scores draft requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pickwise.operators.requests import distinct_requests, resolve, score
from pickwise.session import materialize
from pickwise.sources.parts import PartedTable, latest_by_key
from pickwise.sources.registry import ModelRegistry
from pickwise.streaming.chunks import start


def answer_table(spark: SparkSession, output: str) -> PartedTable:
    schema = "request_id bigint, model_ref string, win_probability double"
    return PartedTable(spark, f"{output}/answers", schema, "request_id", lambda df: df)


def reject_table(spark: SparkSession, output: str) -> PartedTable:
    schema = (
        "request_id bigint, model_ref string, hero_names array<string>, status string"
    )
    merge_fn = latest_by_key("request_id", exists=col("status") != "ok")
    return PartedTable(spark, f"{output}/rejects", schema, "request_id", merge_fn)


def answer_requests(
    requests: DataFrame,
    heroes: DataFrame,
    registry: ModelRegistry,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests and append each to the answers table, or with its status to the rejects table.

    Each micro-batch is scored with the models saved at that time. If a rejected request is redelivered and is now
    valid, its reject is retracted first, so no request is ever in both tables. These tables are the job's only state;
    each micro-batch looks up its request ids in them.
    """
    spark = requests.sparkSession
    answers = answer_table(spark, output)
    rejects = reject_table(spark, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        models = registry.shelf(batch_df)
        is_valid = col("status") == "ok"
        unanswered = distinct_requests(batch_df).join(
            answers.lookup(batch_df), "request_id", "left_anti"
        )
        rejected = rejects.lookup(batch_df).select(
            "request_id", col("status").alias("earlier_status")
        )
        resolved = materialize(
            resolve(unanswered, heroes, models).join(rejected, "request_id", "left"),
            "requests",
        )
        reject_updates = resolved.where(is_valid == col("earlier_status").isNotNull())
        rejects.append(
            reject_updates.select("request_id", "model_ref", "hero_names", "status")
        )
        answers.append(
            score(resolved.where(is_valid), models).select(
                "request_id", "model_ref", "win_probability"
            )
        )

    return start(
        requests, requests.writeStream.foreachBatch(process_batch), output, interval
    )
