"""Exact top-k retrieval over one shard's posting lists using range maximum queries.

A sparse table returns the maximum impact in any range of a posting list in constant time. Summing these over a query's
terms gives an upper bound on the score of every document in an interval. The branch-and-bound search scores the
highest-impact document in each of its best intervals, splits the interval at that pivot, and prunes subintervals whose
bound cannot beat the current top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pickwise.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_group_ids,
    mix64,
)

_TICKET_BITS = 32


class Hits(NamedTuple):
    queries: np.ndarray
    docs: np.ndarray
    scores: np.ndarray


class _PostingRanges(NamedTuple):
    """The half-open posting range ``[lefts, rights)`` and weight of each query term within each interval."""

    lefts: np.ndarray
    rights: np.ndarray
    weights: np.ndarray


class _Intervals(NamedTuple):
    """Document intervals, each with a start (``firsts``), posting range count (``sizes``) and split point (``pivots``)."""

    queries: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    pivots: np.ndarray


class ImpactLists:
    """Concatenated posting lists of the given ``sizes``.

    Within each list, ``docs`` must be ascending and less than ``n_docs``. Impacts must be less than 2 ** 31.
    """

    def __init__(
        self, n_docs: int, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ):
        self._starts = sizes_to_offsets(sizes)
        self._docs = docs
        self._impacts = np.append(impacts, 0)
        self._keys = np.append(
            sizes_to_group_ids(sizes) * n_docs + docs, len(sizes) * n_docs
        )
        # Break impact ties in hash order; otherwise a run of duplicates would be split off one document at a time.
        self._ticket_holders = np.argsort(mix64(np.arange(n_docs)))
        # Level j holds the maximum of the 2 ** j postings starting at each index. Lookups never cross list boundaries.
        self._table = np.empty(
            (int(sizes.max(initial=1)).bit_length(), len(docs)), np.int64
        )
        self._table[0] = (
            impacts << _TICKET_BITS | np.argsort(self._ticket_holders)[docs]
        )
        for level, (row, next_row) in enumerate(zip(self._table, self._table[1:])):
            np.maximum(row[: -(2**level)], row[2**level :], out=next_row[: -(2**level)])
        self.n_scored = 0

    def maxima(
        self, lefts: np.ndarray, rights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum impact in each posting range and a document with that impact."""
        levels = np.frexp(rights - lefts)[1] - 1
        packed_max = np.maximum(
            self._table[levels, lefts], self._table[levels, rights - (1 << levels)]
        )
        return (
            packed_max >> _TICKET_BITS,
            self._ticket_holders[packed_max & (2**_TICKET_BITS - 1)],
        )

    def top(
        self, queries: np.ndarray, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> Hits:
        """Return the top ``k`` documents per query by weighted sum of impacts, breaking ties by lowest document index.

        The input arrays have one entry per term, sorted by query, and weights must be positive. Queries are batched so
        NumPy operates on large arrays: each iteration expands the best half of every query's remaining intervals.
        """
        ranges = _PostingRanges(
            self._starts[list_ids], self._starts[list_ids + 1], weights
        )
        query_ids = np.arange(queries.max(initial=-1) + 1)
        intervals, ranges = self._bounded(
            query_ids, np.zeros_like(query_ids), queries, ranges
        )
        top_hits = Hits(*np.zeros((3, 0), np.int64))
        kth_scores, kth_docs = np.zeros((2, len(query_ids)), np.int64)
        while len(intervals.queries):
            ranks = _rank_within_query(
                intervals.queries, intervals.bounds, intervals.firsts
            )
            should_split = 2 * ranks < np.bincount(intervals.queries)[intervals.queries]
            scored, *parts = self._split(
                *_filter_intervals(intervals, ranges, should_split)
            )

            top_hits = _concat_parts(
                [
                    top_hits,
                    _filter_rows(scored, scored.scores >= kth_scores[scored.queries]),
                ]
            )
            ranks = _rank_within_query(top_hits.queries, top_hits.scores, top_hits.docs)
            top_hits, kth_hits = _filter_rows(top_hits, ranks < k), _filter_rows(
                top_hits, ranks == k - 1
            )
            kth_scores[kth_hits.queries], kth_docs[kth_hits.queries] = (
                kth_hits.scores,
                kth_hits.docs,
            )

            intervals, ranges = map(
                _concat_parts,
                zip(_filter_intervals(intervals, ranges, ~should_split), *parts),
            )
            wins_ties = intervals.firsts < kth_docs[intervals.queries]
            is_candidate = intervals.bounds + wins_ties > kth_scores[intervals.queries]
            intervals, ranges = _filter_intervals(intervals, ranges, is_candidate)
        return _filter_rows(top_hits, top_hits.scores > 0)

    def _split(self, intervals: _Intervals, ranges: _PostingRanges) -> tuple:
        """Return the scored pivots, and the subintervals on either side of them with their posting ranges."""
        (lefts, rights, weights), interval_ids = ranges, sizes_to_group_ids(
            intervals.sizes
        )
        pivot_keys = (
            self._keys[lefts] - self._docs[lefts] + intervals.pivots[interval_ids]
        )
        positions = np.searchsorted(self._keys, pivot_keys)
        has_pivot = self._keys[positions] == pivot_keys
        scores = np.add.reduceat(
            weights * self._impacts[positions] * has_pivot,
            sizes_to_offsets(intervals.sizes)[:-1],
        )
        self.n_scored += len(scores)
        before = _PostingRanges(lefts, positions, weights)
        after = _PostingRanges(positions + has_pivot, rights, weights)
        return (
            Hits(intervals.queries, intervals.pivots, scores),
            self._bounded(intervals.queries, intervals.firsts, interval_ids, before),
            self._bounded(intervals.queries, intervals.pivots + 1, interval_ids, after),
        )

    def _bounded(
        self,
        queries: np.ndarray,
        first_docs: np.ndarray,
        interval_ids: np.ndarray,
        ranges: _PostingRanges,
    ) -> tuple[_Intervals, _PostingRanges]:
        """Drop empty posting ranges and intervals, and compute each remaining interval's upper bound and pivot."""
        is_nonempty = ranges.lefts < ranges.rights
        ranges = _filter_rows(ranges, is_nonempty)
        interval_ids = interval_ids[is_nonempty]
        impacts, docs = self.maxima(ranges.lefts, ranges.rights)
        impacts *= ranges.weights
        starts = np.flatnonzero(run_start_mask(interval_ids))
        sizes = np.diff(starts, append=len(interval_ids))
        is_max = impacts == np.repeat(np.maximum.reduceat(impacts, starts), sizes)
        bounds = np.add.reduceat(impacts, starts)
        pivots = np.maximum.reduceat(docs * is_max, starts)
        return (
            _Intervals(
                queries[interval_ids[starts]],
                first_docs[interval_ids[starts]],
                sizes,
                bounds,
                pivots,
            ),
            ranges,
        )


def _rank_within_query(
    queries: np.ndarray, scores: np.ndarray, docs: np.ndarray
) -> np.ndarray:
    """Return each entry's zero-based rank within its query, ordered by score descending, then document ascending."""
    order = np.lexsort([docs, -scores, queries])
    ranks = np.empty(len(queries), np.int64)
    ranks[order] = (
        np.arange(len(order)) - sizes_to_offsets(np.bincount(queries))[queries[order]]
    )
    return ranks


def _filter_intervals(
    intervals: _Intervals, ranges: _PostingRanges, mask: np.ndarray
) -> tuple[_Intervals, _PostingRanges]:
    return _filter_rows(intervals, mask), _filter_rows(
        ranges, np.repeat(mask, intervals.sizes)
    )


def _filter_rows[Columns: tuple](columns: Columns, mask: np.ndarray) -> Columns:
    rows = np.flatnonzero(mask)
    return type(columns)(*(column[rows] for column in columns))


def _concat_parts[Columns: tuple](parts: list[Columns]) -> Columns:
    return type(parts[0])(*map(np.concatenate, zip(*parts)))
