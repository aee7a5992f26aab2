"""Reports that reshape drafts for analysis and training, and describe the published dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.functions import filters
from pickwise.model.settings import RunSettings
from pickwise.operators import drafts
from pickwise.operators.matches import label
from pickwise.plans.compact import register
from pickwise.queries import inputs
from pickwise.session import new_scratch_path
from pickwise.sources.datasets import read_examples
from pickwise.sources.tables import read_table, table_path


def draft_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pick, with its side, hero name and whether that side won."""
    return drafts.named_picks(
        inputs.drafts(spark, data_dir), read_table(spark, data_dir, "heroes")
    )


def draft_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drafts that pass validation but contain padding or duplicate, unknown or unscorable heroes."""
    return drafts.anomalies(
        inputs.drafts(spark, data_dir), read_table(spark, data_dir, "heroes")
    )


def draft_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted teammate and opponent edges for the matches that pass the compaction filter."""
    return drafts.edges(
        inputs.drafts(spark, data_dir).where(
            filters.min_rank(filters.COMPACTION_MIN_RANK)
        )
    )


def flip_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled draft twice: as played and with the sides swapped."""
    examples = inputs.load_labelled_drafts(spark, data_dir).select(
        "match_id", "draft", label()
    )
    return drafts.from_both_sides(examples).select(
        "match_id", "flipped", "draft", "label"
    )


def hero_difference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each draft as a sparse radiant-minus-dire hero vector, the input to the linear win model."""
    encoded = drafts.with_hero_differences(inputs.load_scorable_drafts(spark, data_dir))
    return encoded.select("match_id", "hero_ids", "differences", label())


def example_minibatches(
    spark: SparkSession, data_dir: str, size: int = RunSettings.batch_size
) -> DataFrame:
    """Group the dataset's training and validation examples into unshuffled mini-batches."""
    return drafts.minibatches(
        read_examples(spark, table_path(data_dir, "dataset_lines")), size
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize and validate each dataset split, and write the results to a manifest table."""
    manifest = register(
        spark, table_path(data_dir, "dataset_lines"), new_scratch_path(spark, "catalog")
    )
    return manifest.drop("location", "version")
