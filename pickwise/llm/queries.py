"""Queries that run each operator on the tables in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    raise_error,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from pickwise.llm.alignment import align_tokens, count_links, with_link_support
from pickwise.llm.contamination import with_contamination
from pickwise.llm.lexical_search import build_index
from pickwise.llm.minhash import Similarity
from pickwise.llm.near_copies import find_near_duplicates
from pickwise.llm.packing import pack_documents
from pickwise.llm.passages import remove_repeated_passages
from pickwise.llm.personal_data import BASE_KINDS, with_personal_data
from pickwise.llm.quality import MIN_QUALITY, fit_quality_rules, with_quality
from pickwise.llm.suffix_tree import fit_suffix_tree
from pickwise.llm.tables import in_fold, is_label_held_out, read_table, training_labels
from pickwise.llm.tasks import select_id_and_text, materialize
from pickwise.llm.toxicity import (
    MIN_TOXICITY,
    estimate_class_prior,
    fit_toxicity,
    with_toxicity,
)
from pickwise.llm.warc import read_archives, write_archives
from pickwise.session import ensure_min_partitions, new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using rules trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    rules = fit_quality_rules(docs, training_labels(spark, data_dir, "quality"))
    return _select_predictions(
        with_quality(ensure_min_partitions(docs), rules, "score"), MIN_QUALITY
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and the CRC-32 of its token ids."""
    pieces = pack_documents(ensure_min_partitions(_read_documents(spark, data_dir)))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model and its unigram baseline.

    The model is trained on six of seven document folds.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(2, 7)
    tree = fit_suffix_tree(ensure_min_partitions(docs.where(~is_held_out)))
    train_tokens = lit(tree.train_tokens).cast("bigint").alias("train_tokens")
    return tree.score(docs.where(is_held_out), with_training=True).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's removed word count and a digest of its remaining text."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over four-word shingles."""
    return find_near_duplicates(
        ensure_min_partitions(_read_documents(spark, data_dir)),
        Similarity(shingle_words=4),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on the positive examples in 80% of the labels."""
    docs = ensure_min_partitions(_read_documents(spark, data_dir))
    labels = training_labels(spark, data_dir, "toxic")
    model = fit_toxicity(
        docs, labels.where(col("label") == 1), estimate_class_prior(labels)
    )
    return _select_predictions(with_toxicity(docs, model, "score"), MIN_TOXICITY)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back. A corrupt record raises an error."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    corruption_error = raise_error(
        concat_ws(" ", "fault", lit("at byte"), "offset", lit("of"), "archive")
    )
    return read_archives(archives, payloads=False).select(
        when(col("fault").isNull(), col("page_id"))
        .otherwise(corruption_error)
        .alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark and a digest of the matched item ids."""
    scanned = with_contamination(
        ensure_min_partitions(_read_documents(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )
    return scanned.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and report the corpus-wide support of its links."""
    aligned = align_tokens(
        ensure_min_partitions(_read_documents(spark, data_dir)),
        fields=["groups", "links"],
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = materialize(
        aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments"
    )
    aligned_with_support = with_link_support(aligned, count_links(aligned))
    return aligned_with_support.select(
        "doc_id", "n_a", "n_b", "n_groups", "support.*", "groups_sha256"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest for the kinds detected by format alone."""
    scanned = with_personal_data(
        ensure_min_partitions(_read_documents(spark, data_dir))
    )
    return scanned.select("doc_id", *_span_digests(col("personal_data"), BASE_KINDS))


def benchmark_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents in the corpus for each benchmark item."""
    return build_index(ensure_min_partitions(_read_documents(spark, data_dir))).search(
        read_table(spark, data_dir, "benchmark")
    )


def _span_digests(spans: Column, base_kinds: Collection[str]) -> list[Column]:
    """Build columns for the span count per base kind, a digest of those spans, and all ``spans`` as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        formatted = transform(
            selected,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    counts = [
        size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(read_table(spark, data_dir, "documents"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_label_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
