"""Connected components of document graphs defined by explicit edges or by shared keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from pickwise.llm.arrays import (
    hash_to_bucket,
    factorize,
    flat,
    list_sizes,
    group_into_lists,
    mix64,
)
from pickwise.llm.tasks import group_count, materialize
from pickwise.operators.joins import join_skewed

EDGE_SCHEMA = "doc_id bigint, other_id bigint"

# Maximum number of edges, and approximate maximum number of keys, that one task holds in memory.
EDGES_PER_TASK = 500_000
_KEYS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for every id with an edge to another.

    ``edges`` must match ``EDGE_SCHEMA``. Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node is
    merged into the neighbour with the smallest hash, itself included. Each round shrinks any graph by a constant factor
    and needs only aggregations and salted joins, so nodes may have any degree. Once at most ``task_links`` edges
    remain, a single task finishes the computation.
    """
    edges, mappings = _materialize_edges(edges), []
    while edges.count() > task_links:
        symmetric_edges = edges.union(edges.select("other_id", "doc_id"))
        sort_keys = [
            struct(xxhash64(name, lit(len(mappings))), col(name).alias("id"))
            for name in edges.columns
        ]
        mapping = materialize(
            symmetric_edges.groupBy("doc_id").agg(
                F.min(least(*sort_keys))["id"].alias("other_id")
            ),
            "moves",
        )
        edges = _materialize_edges(_remap_ids(edges, mapping, "doc_id", "other_id"))
        mappings.append(mapping)

    labels = materialize(
        edges.coalesce(1).mapInArrow(_label_components, EDGE_SCHEMA), "components"
    )
    for mapping in reversed(mappings):
        labels = materialize(_remap_ids(mapping, labels, "other_id"), "components")
    if mappings:
        min_ids = materialize(
            labels.groupBy("other_id").agg(F.min("doc_id").alias("smallest")),
            "components",
        )
        labels = materialize(_remap_ids(labels, min_ids, "other_id"), "components")
    return labels.select("doc_id", col("other_id").alias("component_id"))


def cluster_by_shared_keys(doc_keys: DataFrame, n_keys: int) -> DataFrame:
    """Return ``doc_id`` and ``cluster`` for documents connected by shared hashed ``keys``, directly or transitively.

    ``n_keys`` is the approximate total number of keys. To handle arbitrary key skew, documents with the same key are
    linked only to the one with the smallest id rather than pairwise, and each batch emits a key only once.
    """
    n_buckets = group_count(doc_keys.sparkSession, n_keys, _KEYS_PER_TASK)

    def bucket_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list_sizes(batch["keys"]))
            keys, min_ids, ids, roots = _link_by_shared_keys(
                flat(batch["keys"]), doc_ids
            )
            # Encode each edge found within the batch as a synthetic key shared by its two endpoints.
            edge_keys = mix64(ids)
            keys = np.concatenate([keys, edge_keys, edge_keys])
            doc_ids = np.concatenate([min_ids, ids, roots])
            bucket_ids, columns = group_into_lists(
                hash_to_bucket(keys, n_buckets), keys=keys, holders=doc_ids
            )
            yield pa.record_batch({"bucket": bucket_ids, **columns})

    def build_edges(bucket: pa.Table) -> pa.Table:
        _, _, ids, roots = _link_by_shared_keys(
            flat(bucket["keys"]), flat(bucket["holders"])
        )
        bucket_ids, columns = group_into_lists(
            hash_to_bucket(mix64(ids), n_buckets), ids=ids, roots=roots
        )
        return pa.table({"bucket": bucket_ids, **columns})

    def prune_edges(bucket: pa.Table) -> pa.Table:
        """Reduce each document's co-located edges to one. Similar documents share many keys, so most are redundant."""
        ids, roots = _spanning_edges(flat(bucket["ids"]), flat(bucket["roots"]))
        return pa.table({"doc_id": ids, "other_id": roots})

    key_buckets = doc_keys.select("doc_id", "keys").mapInArrow(
        bucket_keys, "bucket bigint, keys array<bigint>, holders array<bigint>"
    )
    edge_buckets = key_buckets.groupBy("bucket").applyInArrow(
        build_edges, "bucket bigint, ids array<bigint>, roots array<bigint>"
    )
    return connected_components(
        edge_buckets.groupBy("bucket").applyInArrow(prune_edges, EDGE_SCHEMA)
    ).toDF("doc_id", "cluster")


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of an in-memory edge list and the smallest id reachable from each."""
    ids, codes = factorize(np.concatenate([left, right]))
    left, right, roots = codes[: len(left)], codes[len(left) :], np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return ids, ids[roots]


def _spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same components, linking each id to the smallest id in its component."""
    ids, roots = local_components(left, right)
    return ids[ids != roots], roots[ids != roots]


def _link_by_shared_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, the smallest doc id per key, and the ``_spanning_edges`` of documents sharing keys."""
    distinct_keys, codes = np.unique(keys, return_inverse=True)
    min_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, doc_ids)
    needs_edge = doc_ids != min_ids[codes]
    return (
        distinct_keys,
        min_ids,
        *_spanning_edges(doc_ids[needs_edge], min_ids[codes[needs_edge]]),
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.select(
        greatest("doc_id", "other_id"), least("doc_id", "other_id")
    ).toDF("doc_id", "other_id")
    return materialize(
        canonical.where(col("doc_id") != col("other_id")).distinct(), "links"
    )


def _remap_ids(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the ids in ``columns`` using the (old id, new id) rows of ``mapping``. Unmapped ids are unchanged."""
    remapped = df
    for column in columns:
        joined = join_skewed(
            remapped,
            mapping.toDF(column, "target"),
            [column],
            "left",
            df.groupBy(column).count(),
        )
        remapped = joined.withColumn(column, coalesce("target", column)).select(
            df.columns
        )
    return remapped


def _label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        ids, roots = local_components(
            edges["doc_id"].to_numpy(), edges["other_id"].to_numpy()
        )
        yield pa.record_batch({"doc_id": ids, "other_id": roots})
