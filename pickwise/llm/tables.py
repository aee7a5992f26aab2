"""Schemas and readers for the text tables, each stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from pickwise.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``. Column types come from the files, and extra columns are preserved."""
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_label_held_out() -> Column:
    """Return whether a label is in the 20% holdout set, which is excluded from training to evaluate classifiers."""
    return in_fold(0, 5)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` (aliased to ``label``), excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_label_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
