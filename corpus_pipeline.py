"""Preprocess raw documents into packed training sequences.

Each stage consumes the previous stage's output and is materialized to shared storage, so losing an executor recomputes
at most one stage. All stages except the last preserve their input columns, including extra columns of any name; the last
ignores them. Every stage processes full texts of any length, treats null as empty text, and returns no rows for empty
input. Only near-duplicate removal compares rows, so it is the only stage where ties can occur.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from pickwise.llm.contamination import with_contamination
from pickwise.llm.near_copies import drop_near_duplicates
from pickwise.llm.packing import pack_documents
from pickwise.llm.quality import MIN_QUALITY, fit_quality_rules, with_quality
from pickwise.llm.secret_scan import redact_secrets
from pickwise.llm.tables import read_table, training_labels
from pickwise.llm.tasks import materialize, unused_column_name
from pickwise.session import build_session, ensure_min_partitions


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules fitted on the labelled data in ``sf_dir``. Null is scored as empty text."""
    rules = fit_quality_rules(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )
    score_col = unused_column_name(docs)
    return (
        with_quality(docs, rules, score_col)
        .where(col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by the greatest text.

    Texts without words are never treated as duplicates, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``. Empty texts are kept."""
    contamination_col = unused_column_name(docs)
    flagged_df = with_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), column=contamination_col
    )
    return flagged_df.where(~col(contamination_col)["contaminated"]).drop(
        contamination_col
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders and update ``n_chars`` where the text changed. No rows are dropped.

    The input must have an ``n_chars`` column. Null text stays null.
    """
    redacted_col = unused_column_name(docs)
    n_chars = when(col(redacted_col) != col("text"), length(redacted_col)).otherwise(
        col("n_chars")
    )
    redacted_df = docs.withColumn(redacted_col, redact_secrets(col("text")))
    return redacted_df.withColumns(
        {"text": col(redacted_col), "n_chars": n_chars}
    ).drop(redacted_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and position in a 1024-token sequence. Empty text yields one EOS token."""
    chunks_df = pack_documents(docs).withColumn("ids_crc32", crc32("ids"))
    return chunks_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in ``sf_dir``. Empty input returns an empty DataFrame."""
    docs = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
