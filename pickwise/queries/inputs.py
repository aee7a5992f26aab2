"""Shared report inputs derived from the match feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pickwise.functions import filters
from pickwise.operators.matches import current_matches, scorable_drafts, valid_drafts
from pickwise.sources.tables import read_table


def matches(
    spark: SparkSession, data_dir: str, condition: Column | None = None
) -> DataFrame:
    """Load the latest feed record for each match, applying the optional ``condition`` after deduplication."""
    return current_matches(read_table(spark, data_dir, "match_feed"), condition)


def drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matches with five heroes on each team."""
    return valid_drafts(matches(spark, data_dir))


def load_labelled_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid drafts with a known outcome."""
    return drafts(spark, data_dir).where(filters.has_outcome())


def load_scorable_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid drafts that a model can score."""
    return scorable_drafts(matches(spark, data_dir))
