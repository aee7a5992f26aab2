"""Scoring and pick suggestions for user-submitted drafts specified by hero name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import requests
from pickwise.queries.scoring import MAIN_MODEL
from pickwise.session import create_local_df
from pickwise.sources.datasets import read_examples
from pickwise.sources.registry import ModelRegistry
from pickwise.sources.shelf import ModelLoader
from pickwise.sources.tables import read_table, table_path


def resolve_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested hero name is resolved, unmatched or ambiguous."""
    return requests.name_usage(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "heroes")
    )


def score_named_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's win probability under the requested model, or the reason it cannot be scored."""
    return requests.score(*_load_resolved_requests(spark, data_dir)).select(
        "request_id", "status", "hero_ids", "win_probability"
    )


def pick_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each side's win probability with and without each of its picks, for every complete request."""
    return requests.contributions(*_load_resolved_requests(spark, data_dir))


def suggest_last_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top five heroes for each request with exactly one open slot."""
    return requests.last_pick_suggestions(
        *_load_resolved_requests(spark, data_dir), read_table(spark, data_dir, "heroes")
    )


def complete_drafts_greedily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each request's open slots greedily, choosing the best hero for the picking side at each step."""
    return requests.greedy_completions(
        *_load_resolved_requests(spark, data_dir), read_table(spark, data_dir, "heroes")
    )


def backtest_pick_suggestions(
    spark: SparkSession, data_dir: str, model_ref: str = MAIN_MODEL
) -> DataFrame:
    """Measure on the test split whether teams win more often when their pick ranks high among the suggestions."""
    examples_df = read_examples(
        spark, table_path(data_dir, "dataset_lines"), splits=["test"]
    )
    model_loader = ModelRegistry(spark, data_dir).shelf(
        create_local_df(spark, [{"model_ref": model_ref}], "model_ref string")
    )
    return requests.suggestion_backtest(
        examples_df, model_loader, model_ref, read_table(spark, data_dir, "heroes")
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.distinct_requests(read_table(spark, data_dir, "draft_requests"))


def _load_resolved_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModelLoader]:
    """Return the requests with hero names resolved, and a loader for the models they reference."""
    model_loader = ModelRegistry(spark, data_dir).shelf(
        read_table(spark, data_dir, "draft_requests")
    )
    return (
        requests.resolve(
            _read_requests(spark, data_dir),
            read_table(spark, data_dir, "heroes"),
            model_loader,
        ),
        model_loader,
    )
