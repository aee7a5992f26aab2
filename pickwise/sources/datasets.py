"""Readers for match datasets in JSON Lines format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pickwise.functions.splits import split_from_file_name
from pickwise.game import NUM_HEROES
from pickwise.operators.matches import to_examples
from pickwise.operators.records import parse_lines
from pickwise.schemas import CORE_FIELDS, RECORD_FIELDS
from pickwise.session import ensure_min_partitions
from pickwise.sources.folders import Folder
from pickwise.sources.published import is_reference, read_version
from pickwise.sources.tables import is_table, read_with_schema

MANIFEST_FILE = "_manifest.json"


def resolve_dataset_path(spark: SparkSession, dataset: str) -> str:
    """Return a dataset's current location. Compaction output resolves to its current, immutable version."""
    if is_table(dataset) or is_reference(dataset):
        return str(dataset)
    folder = Folder.at(spark, dataset)
    manifest = folder.read_json(MANIFEST_FILE)
    return (folder / manifest["dataset"]).uri if manifest else folder.uri


def read_lines(
    spark: SparkSession, dataset: str, splits: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines (file_name, line_text, split) of ``splits``, by default all. Other splits' files are pruned.

    ``dataset`` is one of: compaction output; a directory of text files whose names start with their split, such as
    ``train-00007.txt``; a glob of such files, like ``dataset/*-000?.txt``; a ``.parquet`` table of their lines,
    which also provides ``line_no``; a published version, such as ``catalog/matches:v2``.
    """
    if is_table(dataset):
        lines_df = read_with_schema(spark, dataset, "dataset_lines")
    elif is_reference(dataset):
        lines_df = read_version(spark, dataset).select(
            col("source_file").alias("file_name"), "line_text", "split"
        )
    else:
        raw_df = spark.read.text(resolve_dataset_path(spark, dataset))
        lines_df = raw_df.select(col("_metadata.file_name"), "*").withColumnRenamed(
            "value", "line_text"
        )

    if "split" in lines_df.columns:
        split_filter = col("split").isin(*splits or ())
    else:
        lines_df = lines_df.withColumn("split", split_from_file_name(col("file_name")))
        split_filter = lit(False)
        for split in splits or ():
            split_filter |= col("file_name").startswith(split)
    return ensure_min_partitions(
        lines_df if splits is None else lines_df.where(split_filter)
    )


def read_examples(
    spark: SparkSession,
    dataset: str,
    splits: Sequence[str] = ("train", "val"),
    match_filter: Column | None = None,
    num_heroes: int = NUM_HEROES,
) -> DataFrame:
    """Read training examples with match_id, radiant_win, draft and label columns, skipping invalid lines.

    ``match_filter`` may reference any known record field and defaults to the training filter.
    """
    fields = CORE_FIELDS if match_filter is None else RECORD_FIELDS
    records_df = parse_lines(read_lines(spark, dataset, splits), fields).where(
        col("match_id").isNotNull()
    )
    return to_examples(records_df, match_filter, num_heroes).drop("line_text")
