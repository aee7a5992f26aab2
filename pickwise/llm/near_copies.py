"""Near-duplicate removal using MinHash LSH with tensored banding (Andoni and Indyk, 2006)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, flatten, row_number, transform, xxhash64

from pickwise.llm.grouping import cluster_similar_documents
from pickwise.llm.minhash import Similarity
from pickwise.llm.tasks import materialize, unused_column_name


@dataclass(frozen=True)
class TensoredBanding:
    """Tensored LSH banding: each pair of the ``bands`` groups of ``rows`` MinHash values keys one hash table.

    The number of tables grows quadratically with the signature length: 20 bands of 3 give 190 tables with 6-value keys
    from 60 permutations, where standard banding would need 1140.
    """

    bands: int
    rows: int = 3

    @classmethod
    def for_similarity(
        cls, similarity: Similarity, max_miss_rate: float = 2e-5, rows: int = 3
    ) -> TensoredBanding:
        """Choose the fewest bands with a false negative rate of at most ``max_miss_rate`` at the threshold."""
        bandings = (cls(bands, rows) for bands in count(2))
        return next(
            banding
            for banding in bandings
            if banding.miss_chance(similarity.percent / 100) <= max_miss_rate
        )

    @property
    def tables(self) -> int:
        return math.comb(self.bands, 2)

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two sets share no LSH key, i.e. that fewer than two of their bands match."""
        match_prob = jaccard**self.rows
        return (1 - match_prob) ** self.bands + self.bands * match_prob * (
            1 - match_prob
        ) ** (self.bands - 1)

    def table_keys(self, band_hashes: Column) -> Column:
        def hash_with_previous_bands(band: Column, index: Column) -> Column:
            return transform(
                F.slice(band_hashes, 1, index),
                lambda previous_band: xxhash64(previous_band, band),
            )

        return flatten(transform(band_hashes, hash_with_previous_bands))


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and a ``kept`` flag per row.

    Every link is verified against the full shingle sets. A null or empty text forms its own cluster, and rows with a
    null id are kept with a null ``component_id``. Rows with the same id count as one document and get the same flag.
    Other columns are ignored, and empty input produces empty output. Texts are never truncated.
    """
    clusters = cluster_similar_documents(
        docs, similarity, TensoredBanding.for_similarity(similarity)
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` cluster, preserving all columns.

    If several rows share that id, the first by descending text is kept; only those rows are sorted. All rows with a
    null id are kept.
    """
    has_id = col("doc_id").isNotNull()
    rank_col = unused_column_name(docs)
    id_counts = (
        find_near_duplicates(docs, similarity)
        .where(has_id)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.where(~col("kept") | (col("count") > 1)), "copies"
    )
    unique_docs = docs.where(has_id).join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    passthrough_docs = unique_docs.union(docs.where(~has_id))
    if (tied_ids := duplicate_ids.where("kept")).isEmpty():
        return passthrough_docs
    # Spark plans this as a window group limit on both sides of the shuffle, so each task emits at most one row per id.
    text_rank = row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    ranked_docs = docs.join(
        tied_ids, docs["doc_id"] == tied_ids["doc_id"], "left_semi"
    ).withColumn(rank_col, text_rank)
    return passthrough_docs.union(ranked_docs.where(col(rank_col) == 1).drop(rank_col))
