"""The part of a suffix tree that scales with the corpus: the subtrees (branches) below its common contexts.

A branch is rooted at a token's shortest uncommon context and contains all longer contexts with that suffix. One task
can therefore count, prune and query a whole branch given only the probabilities at its parent state (its stem).

Each task splits its branches into partitions whose arrays and hash tables fit in the CPU cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pickwise.llm.arrays import sizes_to_offsets, flat, lists, sizes_to_group_ids
from pickwise.llm.contexts import (
    ContextTree,
    Paths,
    Smoothing,
    PathCursor,
    distinct_pairs,
    frequent_keys,
    pair_keys,
    lookup_keys,
)
from pickwise.llm.parcels import PayloadLayout, sort_with_indices

_ENTRY_LAYOUT = PayloadLayout([5, 6])
_NUM_PARTITIONS = 16
_PARTITION_CHUNK_SIZE = 2**15


class _Level(NamedTuple):
    """One tree level: a cursor and the node of each of its paths. ``nodes`` indexes into ``keys`` and ``totals``."""

    walk: PathCursor
    nodes: np.ndarray
    keys: np.ndarray
    totals: np.ndarray


class Branches:
    """All paths of a set of branches. ``symbols`` and ``stems`` cover the paths whose branch meets ``min_count``."""

    def __init__(self, paths: Paths, contexts: ContextTree, min_count: int):
        self._min_count = min_count
        stems, branch_roots = contexts.departures(paths)
        self._parts = [
            (part_paths, stems[rows], self._frequent(cursor))
            for rows, part_paths, cursor in _partition_paths(paths, branch_roots)
        ]
        self.symbols = np.concatenate(
            [
                part_paths.symbols[level.walk.rows]
                for part_paths, _, level in self._parts
            ]
        )
        self.stems = np.concatenate(
            [stems[level.walk.rows] for _, stems, level in self._parts]
        )

    def grow(
        self, stem_probs: np.ndarray, smoothing: Smoothing, min_divergence: float
    ) -> pa.Table:
        """Build the branches and return one row per ``part``: the ``keys``, ``varieties`` and distinct ``stems`` of the
        retained contexts, with their next symbols and counts packed into ``parcel``.

        ``stem_probs`` holds each symbol's leave-one-out probability at its stem. Contexts that meet the minimum count
        are expanded level by level. A context is retained if it or a descendant meets ``min_divergence``.
        """
        part_probs = np.split(
            stem_probs, np.cumsum([len(level.nodes) for *_, level in self._parts])
        )
        tables = [
            self._grow_part(*part, probs, smoothing, min_divergence)
            for part, probs in zip(self._parts, part_probs)
        ]
        return pa.concat_tables(tables).add_column(
            0, "part", [np.arange(_NUM_PARTITIONS)]
        )

    def _grow_part(
        self,
        paths: Paths,
        stems: np.ndarray,
        level: _Level,
        stem_probs: np.ndarray,
        smoothing: Smoothing,
        min_divergence: float,
    ) -> pa.Table:
        probs = np.zeros(len(stems))
        last_passed_depth = np.full(len(stems), -1, np.int8)
        levels = []
        probs[level.walk.rows] = stem_probs
        while len(level.nodes) or not levels:
            rows = level.walk.rows
            nodes, symbols, codes = distinct_pairs(level.nodes, paths.symbols[rows])
            counts, n_distinct, parent_probs = (
                np.bincount(codes),
                np.bincount(nodes),
                np.empty(len(nodes)),
            )
            parent_probs[codes] = probs[rows]
            discounted_probs, backoff = smoothing.blend(
                counts, level.totals[nodes], n_distinct[nodes], left_out=1
            )
            child_probs = discounted_probs + backoff * parent_probs
            passed = (
                np.bincount(nodes, counts * np.log(child_probs / parent_probs))
                >= min_divergence * level.totals
            )
            probs[rows] = child_probs[codes]
            last_passed_depth[rows.compress(passed[level.nodes])] = len(levels)
            levels.append((level, n_distinct, symbols, counts))
            level = self._frequent(paths.lengthen(level.walk))

        entries = []
        for depth, (level, n_distinct, symbols, counts) in enumerate(levels):
            retained_paths, node_stems = np.flatnonzero(
                last_passed_depth[level.walk.rows] >= depth
            ), np.full(len(level.keys), -1)
            node_stems[level.nodes[retained_paths]] = stems[
                level.walk.rows[retained_paths]
            ]
            is_node_retained = node_stems >= 0
            node_columns = (
                values[is_node_retained]
                for values in (level.keys, n_distinct, node_stems)
            )
            is_pair_retained = np.repeat(is_node_retained, n_distinct)
            entries.append(
                (*node_columns, symbols[is_pair_retained], counts[is_pair_retained])
            )
        keys, n_distinct, stems, *payload_columns = map(np.concatenate, zip(*entries))
        list_columns = {
            "keys": keys,
            "varieties": n_distinct,
            "stems": np.unique(stems).astype(np.int32),
        }
        row = {
            name: lists([0, len(values)], values)
            for name, values in list_columns.items()
        }
        return pa.table(
            row
            | {
                "parcel": _ENTRY_LAYOUT.pack(
                    payload_columns, sizes_to_offsets([n_distinct.sum()])
                )
            }
        )

    def _frequent(self, cursor: PathCursor) -> _Level:
        indices, totals, nodes = frequent_keys(cursor.keys, self._min_count)
        return _Level(
            cursor.where(nodes >= 0),
            nodes.compress(nodes >= 0),
            cursor.keys[indices],
            totals,
        )


def match_longest_contexts(
    paths: Paths, cursor: PathCursor, branches: pa.Table, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse each path from its branch root to its longest matching context in ``branches``.

    Returns ``(intercepts, weights)``. The probability of a path's symbol there is ``intercept + weight * stem_prob``.
    """
    intercepts = np.zeros(len(paths.symbols))
    weights = np.ones(len(paths.symbols))
    for part_id, (rows, part_paths, part_cursor) in enumerate(
        _partition_paths(paths, cursor)
    ):
        part_branches = branches.filter(branches["part"].to_numpy() == part_id)
        intercepts[rows], weights[rows] = _match_partition(
            part_paths, part_cursor, part_branches, smoothing
        )
    return intercepts, weights


def _match_partition(
    paths: Paths, cursor: PathCursor, branches: pa.Table, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray]:
    keys = flat(branches["keys"])
    n_distinct = flat(branches["varieties"])
    (symbols, counts), _ = _ENTRY_LAYOUT.unpack(branches["parcel"])
    totals = np.diff(sizes_to_offsets(counts)[sizes_to_offsets(n_distinct)])
    pairs = pair_keys(symbols, sizes_to_group_ids(n_distinct))
    counts, levels = np.append(counts, 0), []
    while len(cursor.rows) or not levels:
        nodes = lookup_keys(cursor.keys, keys)
        cursor = cursor.where(nodes >= 0)
        levels.append((cursor.rows, nodes.compress(nodes >= 0)))
        cursor = paths.lengthen(cursor)

    query_pairs = np.concatenate(
        [pair_keys(paths.symbols[rows], nodes) for rows, nodes in levels]
    )
    counts_by_level = np.split(
        counts[lookup_keys(query_pairs, pairs)],
        np.cumsum([len(rows) for rows, _ in levels]),
    )
    intercepts = np.zeros(len(paths.symbols))
    weights = np.ones(len(paths.symbols))
    for (rows, nodes), level_counts in zip(levels, counts_by_level):
        discounted_probs, backoff = smoothing.blend(
            level_counts, totals[nodes], n_distinct[nodes]
        )
        intercepts[rows] = discounted_probs + backoff * intercepts[rows]
        weights[rows] *= backoff
    return intercepts, weights


def _partition_paths(
    paths: Paths, cursor: PathCursor
) -> Iterator[tuple[np.ndarray, Paths, PathCursor]]:
    """Hash-partition paths positioned at their branch roots. Yield each partition's rows, copied paths and cursor."""
    partitions = [[] for _ in range(_NUM_PARTITIONS)]
    for offset in range(0, max(len(cursor.rows), 1), _PARTITION_CHUNK_SIZE):
        # Skip the highest bits of the key, which were already used to assign the bucket.
        part_ids, order = sort_with_indices(
            cursor.keys[offset : offset + _PARTITION_CHUNK_SIZE] >> 24
            & (_NUM_PARTITIONS - 1)
        )
        rows, keys, depths = (values[offset:].take(order) for values in cursor)
        sorted_arrays = rows, keys, depths, paths.tokens.take(rows, 1)
        for partition, (start, end) in zip(
            partitions,
            pairwise(np.searchsorted(part_ids, range(_NUM_PARTITIONS + 1)).tolist()),
        ):
            partition.append([values[..., start:end] for values in sorted_arrays])
    while partitions:
        rows, keys, depths, tokens = (
            np.concatenate(chunks, axis=-1) for chunks in zip(*partitions.pop(0))
        )
        yield rows, Paths(tokens), PathCursor(np.arange(len(rows)), keys, depths)
