"""Cluster similar documents by MinHash signature, using a pluggable LSH banding scheme."""

from __future__ import annotations

from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from pickwise.llm.arrays import lists
from pickwise.llm.components import connected_components, cluster_by_shared_keys
from pickwise.llm.minhash import Similarity, band_hashes, signatures
from pickwise.llm.tasks import (
    select_id_and_text,
    apply_text_udf,
    materialize,
    prefilter_by_ids,
)
from pickwise.llm.verification import BLOCK_BYTES, build_verified_links
from pickwise.operators.joins import join_skewed


class Banding(Protocol):
    """LSH scheme that derives keys for ``tables`` hash tables from ``bands`` groups of ``rows`` MinHash values."""

    bands: int
    rows: int
    tables: int

    def table_keys(self, band_hashes: Column) -> Column: ...


def cluster_similar_documents(
    docs: DataFrame,
    similarity: Similarity,
    banding: Banding,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

    Documents with identical shingle sets are linked directly, and only the one with the smallest id goes through LSH.
    Documents that share an LSH key form a candidate cluster. Only candidate texts are shuffled, to verify links against
    the full shingle sets.

    Null and empty texts are never linked. Rows with the same id count as one document, which can match on any of their
    texts. Rows with a null id are never linked and get a null ``component_id``. Other columns are ignored.
    """

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        hashes, offsets = similarity.sets(texts)
        bands = band_hashes(
            signatures(hashes, offsets, banding.bands * banding.rows), banding.rows
        )
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        fields = {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "bands": lists(banding.bands * np.arange(len(offsets)), bands.T.ravel()),
        }
        return pa.record_batch(fields).to_struct_array()

    docs = select_id_and_text(docs)
    sketch_col = apply_text_udf(
        col("text"),
        compute_sketches,
        "n_shingles bigint, digest binary, bands array<bigint>",
    )
    sketches = materialize(
        docs.select("doc_id", sketch_col.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )
    valid_sketches = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    canonical_ids = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("count")
    )
    canonical_ids = materialize(canonical_ids, "originals")

    canonical_sketches = valid_sketches.join(
        canonical_ids, ["digest", "doc_id"], "left_semi"
    )
    lsh_keys = canonical_sketches.select(
        "doc_id", banding.table_keys(col("bands")).alias("keys")
    )
    clusters = cluster_by_shared_keys(lsh_keys, canonical_ids.count() * banding.tables)
    candidates = (
        prefilter_by_ids(docs.dropna(), clusters).distinct().join(clusters, "doc_id")
    )
    links = build_verified_links(candidates, similarity, block_bytes).union(
        _link_identical_sets(valid_sketches, canonical_ids)
    )
    clustered = join_skewed(
        sketches.select("doc_id", "n_shingles"),
        connected_components(links),
        ["doc_id"],
        "left",
    )
    return clustered.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def _link_identical_sets(sketches: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to their canonical id, spreading skewed digests across tasks."""
    duplicate_digests = canonical_ids.where(col("count") > 1).select(
        "digest", col("doc_id").alias("other_id")
    )
    duplicates = join_skewed(
        sketches.select("digest", "doc_id"),
        duplicate_digests,
        ["digest"],
        sizes=canonical_ids,
    )
    return duplicates.select("doc_id", "other_id")
