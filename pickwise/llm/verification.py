"""Verify which members of a candidate cluster are near-duplicates by comparing their full shingle sets.

Each cluster is split into task-sized blocks, which are compared pairwise. A text is therefore shuffled once per
block instead of once per candidate pair, and only enough edges to span each connected component are returned.

This would be quadratic for an oversized cluster. Such clusters have three causes, each with an exact, linear solution:

- Shared boilerplate. Similar texts must share one of their rarest shingles (the prefix filter), so reclustering on
  those shingles alone breaks the cluster up. A size filter then prunes texts with too much unique content.
- Many variants of one text. Every block is first compared with the cluster's most typical text. All members connected
  to it form the core. They are already in one component, so only pairs with a non-core member need comparing.
- Gradual drift, as in page revisions that only resemble their neighbours. Texts sharing a rare shingle form a star
  centred on the most typical of them, and comparisons stay within each star. Every similar pair shares a star.

Every join on a cluster or a shingle salts its hot keys, so no task receives a whole cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pickwise.llm.arrays import lists
from pickwise.llm.components import (
    EDGE_SCHEMA,
    cluster_by_shared_keys,
    local_components,
)
from pickwise.llm.minhash import Similarity
from pickwise.llm.tasks import apply_text_udf, materialize
from pickwise.operators.joins import join_skewed

# Target block size. Each text counts as its length plus _TEXT_OVERHEAD_BYTES, limiting a block to about 64 texts.
BLOCK_BYTES = 2 * 2**20
_TEXT_OVERHEAD_BYTES = 2**15
_MAX_UNFILTERED_BLOCKS = 4


def build_verified_links(
    members: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges that form the same connected components as the full set of similar pairs.

    ``members`` must have the columns ``cluster``, ``doc_id`` and ``text``.
    """
    members = materialize(members, "candidates").withColumn("in_core", lit(False))
    sizes = _count_blocks_per_cluster(members, block_bytes)
    is_oversized = col("rest_blocks") > _MAX_UNFILTERED_BLOCKS
    edges = _compare_blocks(
        _join_cluster_stats(members, sizes.where(~is_oversized), sizes), similarity
    )
    if sizes.where(is_oversized).isEmpty():
        return edges

    oversized_members = _join_cluster_stats(
        members, sizes.where(is_oversized), sizes
    ).select("doc_id", "text")
    prefixes = _compute_prefixes(oversized_members, similarity)
    marked = _mark_cores(
        _cluster_by_prefix_filter(oversized_members, prefixes, similarity),
        similarity,
        block_bytes,
    )
    sizes = _count_blocks_per_cluster(marked, block_bytes)
    unresolved = sizes.where("rest_blocks > 0 AND rest_blocks + core_blocks > 1")
    if unresolved.where(is_oversized).isEmpty():
        remaining = _join_cluster_stats(marked, unresolved, sizes)
    else:
        remaining = _split_into_stars_if_cheaper(
            marked, unresolved, sizes, prefixes, block_bytes
        )
    return edges.union(marked.select("doc_id", "other_id")).union(
        _compare_blocks(remaining, similarity)
    )


def _split_into_stars_if_cheaper(
    marked: DataFrame,
    unresolved: DataFrame,
    sizes: DataFrame,
    prefixes: DataFrame,
    block_bytes: int,
) -> DataFrame:
    """Return the members of the ``unresolved`` clusters, splitting a cluster into stars if that shuffles fewer texts.

    Stars are planned from ids without the texts. A star entirely within the core adds no edges and is skipped.
    """
    marked = marked.drop("other_id").withColumn("variant", F.hash("text"))
    join_keys = ["doc_id", "variant"]
    oversized = _join_cluster_stats(
        marked, unresolved.where(col("rest_blocks") > _MAX_UNFILTERED_BLOCKS), sizes
    )
    metadata = oversized.select(
        col("cluster").alias("whole"),
        *join_keys,
        "in_core",
        octet_length("text").alias("bytes"),
    )
    postings = materialize(metadata.join(prefixes, join_keys), "holders").withColumn(
        "key", explode("keys")
    )
    center = F.max(struct("typicality", "doc_id"))["doc_id"].alias("cluster")
    key_stats = materialize(
        postings.groupBy("key").agg(
            count("*").alias("count"), center, F.min("in_core").alias("done")
        ),
        "keys",
    )
    centers = key_stats.where((col("count") > 1) & ~col("done")).select(
        "key", "cluster"
    )
    with_centers = join_skewed(postings, centers, ["key"], sizes=key_stats)
    assignments = materialize(
        with_centers.select("cluster", *metadata.columns).distinct(), "seats"
    )

    stars = _count_blocks_per_cluster(
        assignments, block_bytes, col("bytes"), whole=first("whole")
    )
    shuffle_cost = col("count") * col("rest_blocks")
    star_costs = (
        stars.groupBy("whole").agg(F.sum(shuffle_cost)).toDF("cluster", "in_stars")
    )
    skip_split = (col("rest_blocks") <= _MAX_UNFILTERED_BLOCKS) | (
        col("in_stars") >= shuffle_cost
    )
    unsplit = materialize(
        unresolved.join(star_costs, "cluster", "left")
        .where(skip_split)
        .drop("in_stars"),
        "clusters",
    )
    selected_stars = stars.join(
        unsplit.select(col("cluster").alias("whole")), "whole", "left_anti"
    ).drop("whole")
    star_members = (
        _join_cluster_stats(assignments, selected_stars, stars)
        .join(marked.select(*join_keys, "text"), join_keys)
        .drop("whole", "bytes")
    )
    return _join_cluster_stats(marked, unsplit, sizes).unionByName(star_members)


def _join_cluster_stats(
    members: DataFrame, stats: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Inner-join ``members`` with ``stats`` on ``cluster``. ``sizes`` has every cluster's ``count``, for salting."""
    return join_skewed(members, stats.drop("count"), ["cluster"], sizes=sizes)


def _aggregate_by_cluster(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Materialize each cluster's member ``count`` and the given ``aggregates``."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return materialize(
        members.groupBy("cluster").agg(count("*").alias("count"), *agg_exprs),
        "clusters",
    )


def _num_blocks(
    block_bytes: int, condition: Column, size: Column | None = None
) -> Column:
    size = octet_length("text") if size is None else size
    return ceil(
        F.sum(when(condition, size + _TEXT_OVERHEAD_BYTES).otherwise(0)) / block_bytes
    )


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id", "text"), col(blocks))


def _count_blocks_per_cluster(
    members: DataFrame,
    block_bytes: int,
    size: Column | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    rest_blocks = _num_blocks(block_bytes, ~col("in_core"), size)
    core_blocks = _num_blocks(block_bytes, col("in_core"), size)
    return _aggregate_by_cluster(
        members, rest_blocks=rest_blocks, core_blocks=core_blocks, **extra_aggs
    )


def _compare_blocks(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each cluster's blocks pairwise, skipping core-to-core pairs. A single block is compared with itself."""
    rest_blocks = col("rest_blocks")
    total_blocks = col("rest_blocks") + col("core_blocks")
    block = when(col("in_core"), rest_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("rest_blocks")
    )
    other_blocks = sequence(
        lit(0), when(col("in_core"), rest_blocks).otherwise(total_blocks) - 1
    )
    block_pairs = (
        members.withColumn("block", block)
        .withColumn("other", explode(other_blocks))
        .where((col("other") != col("block")) | (total_blocks == 1))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("cluster", "low", "high", "doc_id", "text")
    )

    def build_edges(block_pair: pa.Table) -> pa.Table:
        return pa.table(
            {
                "doc_id": block_pair["doc_id"],
                "other_id": _find_component_roots(block_pair, similarity),
            }
        )

    return (
        block_pairs.groupBy("cluster", "low", "high")
        .applyInArrow(build_edges, EDGE_SCHEMA)
        .where("doc_id != other_id")
        .distinct()
    )


def _find_component_roots(members: pa.Table, similarity: Similarity) -> np.ndarray:
    ids = members["doc_id"].to_numpy()
    left, right = similarity.alike(members["text"].combine_chunks())
    distinct_ids, roots = local_components(
        np.append(ids, ids[left]), np.append(ids, ids[right])
    )
    return roots[np.searchsorted(distinct_ids, ids)]


def _compute_prefixes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each text's prefix ``keys`` and its ``typicality``, a measure of how common its shingles are.

    The keys are the text's rarest shared shingles. Any similar text must contain at least one of them.
    """
    shingle_sets = apply_text_udf(
        col("text"),
        lambda texts: lists(*reversed(similarity.sets(texts))),
        "array<bigint>",
    )
    docs = docs.withColumn("variant", F.hash("text"))
    postings = docs.withColumn("set", shingle_sets).select(
        "doc_id",
        "variant",
        F.size("set").cast("bigint").alias("size"),
        explode("set").alias("shingle"),
    )
    counts = materialize(
        postings.groupBy("shingle").count().where(col("count") > 1), "shingles"
    )
    shared_shingles = (
        join_skewed(postings, counts, ["shingle"], sizes=counts)
        .groupBy("doc_id", "variant", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle"))).alias("rarest"),
            F.sum("count").alias("total"),
        )
    )
    # A match may lack this many of the text's shared shingles, in addition to the shingles unique to the text.
    max_missing = F.size("rarest") - ceil(col("size") * similarity.percent / 100)
    prefixes = shared_shingles.where(max_missing >= 0).select(
        "doc_id",
        "variant",
        "size",
        F.size("rarest").cast("bigint").alias("shared"),
        (col("total") / col("size")).alias("typicality"),
        F.slice("rarest.shingle", 1, (max_missing + 1).cast("int")).alias("keys"),
    )
    return materialize(prefixes, "prefixes")


def _cluster_by_prefix_filter(
    docs: DataFrame, prefixes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Cluster texts by the prefix filter. Adds ``cluster`` and ``typicality``."""
    docs = docs.withColumn("variant", F.hash("text"))
    clusters = cluster_by_shared_keys(
        prefixes, prefixes.agg(F.sum(F.size("keys"))).first()[0] or 0
    )
    members = _prune_unmatchable_texts(prefixes.join(clusters, "doc_id"), similarity)
    return materialize(docs.join(members, ["doc_id", "variant"]), "candidates")


def _prune_unmatchable_texts(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Drop texts that would miss the threshold even if the cluster's smallest text had all their shared shingles."""
    sizes = _aggregate_by_cluster(members, smallest=F.min("size"))
    min_union = col("size") + col("smallest") - col("shared")
    candidates = _join_cluster_stats(members, sizes, sizes).where(
        100 * col("shared") >= similarity.percent * min_union
    )
    return candidates.select("doc_id", "variant", "cluster", "typicality")


def _mark_cores(
    members: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Compare each block with its cluster's anchor and flag the members connected to it as ``in_core``.

    Also adds ``other_id``: the anchor's id for core members, otherwise the component root within the block.
    """
    anchor = F.max(struct("typicality", "doc_id", "text"))
    stats = _aggregate_by_cluster(
        members, blocks=_num_blocks(block_bytes, lit(True)), anchor=anchor
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    anchors = stats.select(
        "cluster",
        block_ids,
        "anchor.doc_id",
        "anchor.text",
        lit(True).alias("is_anchor"),
    )
    block_members = _join_cluster_stats(members, stats.drop("anchor"), stats)
    block_members = block_members.select(
        "cluster", _assign_block("blocks"), "doc_id", "text", lit(False)
    )

    def mark_block(block: pa.Table) -> pa.Table:
        roots = _find_component_roots(block, similarity)
        is_anchor = block["is_anchor"].to_numpy()
        in_core = roots == roots[is_anchor]
        anchor_id = block["doc_id"].to_numpy()[is_anchor]
        columns = {name: block[name] for name in ("cluster", "text", "doc_id")}
        return pa.table(
            columns
            | {"other_id": np.where(in_core, anchor_id, roots), "in_core": in_core}
        ).filter(~is_anchor)

    blocks = anchors.union(block_members).groupBy("cluster", "block")
    return materialize(
        blocks.applyInArrow(
            mark_block, f"cluster bigint, text string, {EDGE_SCHEMA}, in_core boolean"
        ),
        "cores",
    )
