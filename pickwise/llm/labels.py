"""Deterministic, size-limited sampling of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from pickwise.llm.tasks import select_id_and_text


def mean_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the mean 0/1 ``label`` for each ``doc_id`` present in both ``docs`` and ``labels``, ignoring nulls."""
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("label").cast("double")
    ).dropna()
    label_means = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return label_means.join(
        select_id_and_text(docs).select("doc_id").distinct(), "doc_id"
    )


def sample_labelled_texts(
    docs: DataFrame, label_means: DataFrame, max_ids: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the ``max_ids`` ids in ``label_means`` with the smallest hashes."""
    sampled_labels = label_means.orderBy(xxhash64("doc_id"), "doc_id").limit(max_ids)
    return select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
