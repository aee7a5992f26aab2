"""The nodes of a probabilistic suffix tree over words, and their smoothed next-symbol distributions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pickwise.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    combine_hashes,
    index_in,
)
from pickwise.llm.parcels import PayloadLayout, sort_with_indices
from pickwise.llm.vocabulary import END, UNKNOWN

ROOT = 0
_ROOT_KEY = 1

# A symbol and a state are packed into 63 bits.
_STATE_BITS = 26
COUNT_LAYOUT = PayloadLayout([5, 4, 6])

# The counts of this many most frequent tokens are stored in a dense array to avoid a binary search.
_LISTED_TOKENS = 2**17

# The Fibonacci hashing multiplier, and the log2 size of a hash table that fits in a CPU core's cache.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_SLOT_BITS = 16


class PathCursor(NamedTuple):
    """Traversal state for the paths at ``rows``: the key and the depth in tokens of each path's current context."""

    rows: np.ndarray
    keys: np.ndarray
    depths: np.ndarray

    def where(self, mask: np.ndarray) -> PathCursor:
        indices = np.flatnonzero(mask)
        return PathCursor(*(values.take(indices) for values in self))


@dataclass(frozen=True)
class Paths:
    """Symbols and their contexts. Row 0 of ``tokens`` holds the symbols, and row ``i`` the tokens ``i`` positions back.

    ``END`` as the oldest token marks the start of the text. A path stops before its first ``UNKNOWN``.
    """

    tokens: np.ndarray

    @classmethod
    def of(
        cls,
        texts: np.ndarray,
        positions: np.ndarray | slice,
        max_depth: int,
        first_rare: int,
    ) -> Paths:
        """Build the paths at ``positions``. Contexts stop before a rare word, which would make them as rare as it."""
        symbols = texts[positions]
        padded = np.concatenate([np.full(max_depth, END, texts.dtype), texts])
        tokens = np.empty((1 + max_depth, len(symbols)), texts.dtype)
        is_active = np.ones(len(symbols), bool)
        tokens[0] = symbols
        for depth, row in enumerate(tokens[1:], 1):
            prev_tokens = padded[max_depth - depth : -depth][positions]
            is_active &= prev_tokens < first_rare
            # Set inactive paths to UNKNOWN, which is 1. Arithmetic is much faster than a conditional select.
            np.multiply(prev_tokens, is_active, out=row)
            row += ~is_active
            is_active = row > UNKNOWN
        return cls(tokens)

    @property
    def symbols(self) -> np.ndarray:
        return self.tokens[0]

    def start(self) -> PathCursor:
        """Return a cursor at depth 1 for the paths that have a context."""
        rows = np.flatnonzero(self.tokens[1] != UNKNOWN)
        return PathCursor(
            rows, word_keys(self.tokens[1, rows]), np.ones(len(rows), np.int8)
        )

    def lengthen(self, cursor: PathCursor) -> PathCursor:
        """Extend each context by one preceding token, dropping the paths that have ended."""
        max_depth = len(self.tokens) - 1
        prev_tokens = self.tokens.take(
            (cursor.depths + 1).astype(np.int64) * len(self.symbols) + cursor.rows,
            mode="clip",
        )
        extended = PathCursor(
            cursor.rows,
            combine_hashes(cursor.keys, prev_tokens.astype(np.int64)),
            cursor.depths + 1,
        )
        return extended.where((prev_tokens != UNKNOWN) & (cursor.depths < max_depth))


def word_keys(tokens: np.ndarray) -> np.ndarray:
    """Return the key of the single-token context for each token."""
    return combine_hashes(np.full(len(tokens), _ROOT_KEY), tokens.astype(np.int64))


def lookup_keys(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return an index into ``known_keys`` for each key, or -1 if it is missing. Equal keys get the same index.

    A direct-mapped hash table resolves nearly all lookups. Only collisions fall back to a full search.
    """
    if not len(known_keys):
        return np.full(len(keys), -1)
    bits = min(
        len(known_keys).bit_length() + 4,
        max(len(known_keys).bit_length() + 1, _CACHED_SLOT_BITS),
    )

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * _HASH_MULTIPLIER >> (64 - bits)).view(np.int64)

    hash_table = np.zeros(2**bits, np.int32)
    has_collision = np.zeros(2**bits, bool)
    slots = hash_to_slots(known_keys)
    hash_table[slots] = np.arange(len(known_keys), dtype=np.int32)
    indices = hash_table.take(slots).astype(np.int64)
    evicted = np.flatnonzero(known_keys.take(indices) != known_keys)
    if keys is known_keys:
        unresolved = evicted
    else:
        has_collision[slots[evicted]], slots = True, hash_to_slots(keys)
        indices = hash_table.take(slots).astype(np.int64)
        is_miss = known_keys.take(indices) != keys
        unresolved = np.flatnonzero(is_miss & has_collision.take(slots))
        indices |= -is_miss.astype(np.int64)
    indices[unresolved] = np.append(evicted, -1).take(
        index_in(keys[unresolved], known_keys[evicted])
    )
    return indices


def frequent_keys(
    keys: np.ndarray, min_count: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the keys that occur at least ``min_count`` times.

    Returns an index into ``keys`` and a count for each frequent key, and each input key's index among them, or -1.
    """
    indices = lookup_keys(keys, keys)
    counts = np.bincount(indices)
    codes = np.full(len(keys), -1)
    frequent = np.flatnonzero(counts >= max(math.ceil(min_count), 1))
    codes[frequent] = np.arange(len(frequent))
    return frequent, counts[frequent], codes[indices]


def frequent_contexts(paths: Paths, min_support: float) -> Iterator[pa.RecordBatch]:
    """Yield the ``key``, ``parent_key``, ``depth`` and ``count`` of each frequent context.

    ``min_support`` is the minimum fraction of the symbols that a context must precede.
    """
    n_symbols = len(paths.symbols)
    cursor = paths.start()
    yield pa.record_batch(
        {
            "key": [_ROOT_KEY],
            "parent_key": [_ROOT_KEY],
            "depth": [0],
            "count": [n_symbols],
        }
    )
    prev_keys = np.full(n_symbols, _ROOT_KEY)
    while len(cursor.rows):
        indices, counts, nodes = frequent_keys(cursor.keys, min_support * n_symbols)
        keys = cursor.keys[indices]
        parent_keys = prev_keys[cursor.rows[indices]]
        depths = cursor.depths[indices].astype(np.int64)
        yield pa.record_batch(
            {"key": keys, "parent_key": parent_keys, "depth": depths, "count": counts}
        )
        prev_keys[cursor.rows] = cursor.keys
        cursor = paths.lengthen(cursor.where(nodes >= 0))


@dataclass(frozen=True)
class ContextTree:
    """A suffix tree in which dropping a context's oldest token gives its parent. A state is a node's array index.

    ``by_word`` maps each frequent token to its single-token state. Its last entry is the root, for all other tokens.
    """

    keys: np.ndarray
    parents: np.ndarray
    depth: int
    by_word: np.ndarray

    @classmethod
    def of(cls, contexts: pa.Table, n_words: int) -> ContextTree:
        """Build a tree from rows with the ``frequent_contexts`` schema. All token ids must be below ``n_words``."""
        contexts = contexts.filter(contexts["depth"].to_numpy() > 0).sort_by("key")
        keys = np.append(_ROOT_KEY, contexts["key"].to_numpy())
        parents = np.append(ROOT, index_in(contexts["parent_key"].to_numpy(), keys))
        by_word = np.append(
            np.maximum(index_in(word_keys(np.arange(n_words)), keys), ROOT), ROOT
        )
        return cls(
            keys, parents, max(contexts["depth"].to_pylist(), default=0), by_word
        )

    def __len__(self) -> int:
        return len(self.keys)

    def last_tokens(self) -> np.ndarray:
        """Return the most recent token of each state. The root's entry is not meaningful."""
        tokens = np.zeros(len(self), np.int64)
        tokens[self.by_word] = np.arange(len(self.by_word))
        for _ in range(self.depth):
            tokens = np.where(self.parents == ROOT, tokens, tokens[self.parents])
        return tokens

    def departures(self, paths: Paths) -> tuple[np.ndarray, PathCursor]:
        """Return each path's longest matching state, and a cursor at the next context of paths that exit the tree."""
        states = self.by_word.take(paths.tokens[1], mode="clip")
        rows = np.flatnonzero((states == ROOT) & (paths.tokens[1] != UNKNOWN))
        exit_cursors = [
            PathCursor(
                rows, word_keys(paths.tokens[1][rows]), np.ones(len(rows), np.int8)
            )
        ]
        rows = np.flatnonzero(states != ROOT)
        for depth in range(2, len(paths.tokens)):
            prev_tokens = paths.tokens[depth][rows]
            keys = combine_hashes(self.keys[states[rows]], prev_tokens.astype(np.int64))
            children = lookup_keys(keys, self.keys)
            unmatched = np.flatnonzero((children < 0) & (prev_tokens != UNKNOWN))
            matched = np.flatnonzero(children >= 0)
            exit_cursors.append(
                PathCursor(
                    rows[unmatched],
                    keys[unmatched],
                    np.full(len(unmatched), depth, np.int8),
                )
            )
            states[rows := rows[matched]] = children[matched]
        return states, PathCursor(*map(np.concatenate, zip(*exit_cursors)))

    def pruned(self, keep_mask: np.ndarray) -> np.ndarray:
        """Map each state to its longest suffix among the states in ``keep_mask`` and their ancestors."""
        retained = keep_mask.copy()
        suffixes = np.arange(len(self))
        for _ in range(self.depth):
            retained[self.parents[retained]] = True
        for _ in range(self.depth):
            suffixes = np.where(retained[suffixes], suffixes, self.parents[suffixes])
        return suffixes


def pair_keys(symbols: np.ndarray, states: np.ndarray | int) -> np.ndarray:
    return symbols.astype(np.int64, copy=False) << _STATE_BITS | states


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of non-negative integers. Return both sides and each input pair's index into them."""
    bits = int(right.max(initial=0)).bit_length()
    keys, order = sort_with_indices(left.astype(np.int64, copy=False) << bits | right)
    is_run_start = run_start_mask(keys)
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_run_start.astype(np.int64)) - 1
    keys = keys.compress(is_run_start)
    return keys >> bits, keys & (2**bits - 1), codes


def count_pairs(
    symbols: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (symbol, state) pairs and their counts."""
    keys, counts = np.unique(pair_keys(symbols, states), return_counts=True)
    return keys >> _STATE_BITS, keys & (2**_STATE_BITS - 1), counts


class Pairs:
    """Sorted distinct (symbol, state) pairs. ``codes`` holds each input pair's index into them."""

    def __init__(self, symbols: np.ndarray, states: np.ndarray):
        self.symbols, self.states, self.codes = distinct_pairs(symbols, states)
        self._keys = pair_keys(self.symbols, self.states)


class Counts(Pairs):
    """Counts of how often each symbol follows each state."""

    def __init__(
        self, symbols: np.ndarray, states: np.ndarray, counts: np.ndarray | None = None
    ):
        super().__init__(symbols, states)
        self.counts = np.bincount(self.codes, counts).astype(np.int64)

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Counts:
        """Unpack the ``parcel`` column and sum the counts per (symbol, state) pair."""
        return cls(*COUNT_LAYOUT.unpack(rows["parcel"])[0])

    def parcel(self, mask: np.ndarray) -> pa.Array:
        columns = [values[mask] for values in (self.symbols, self.states, self.counts)]
        return COUNT_LAYOUT.pack(columns, sizes_to_offsets([np.count_nonzero(mask)]))

    def with_suffixes(self, contexts: ContextTree) -> Counts:
        """Roll up each context's counts to all of its suffixes."""
        levels = [(self.symbols, self.states, self.counts)]
        for _ in range(contexts.depth):
            symbols, states, counts = (
                values[levels[-1][1] != ROOT] for values in levels[-1]
            )
            levels.append((symbols, contexts.parents[states], counts))
        return Counts(*map(np.concatenate, zip(*levels)))

    def at(self, symbols: np.ndarray, states: np.ndarray | int) -> np.ndarray:
        """Return the count of each (symbol, state) pair, or 0 if it is unseen."""
        keys = pair_keys(symbols, states)
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            np.append(self._keys, -1)[indices] == keys,
            np.append(self.counts, 0)[indices],
            0,
        )


@dataclass(frozen=True)
class Smoothing:
    """Next-symbol distributions with add-one smoothing at the root and interpolated discounting below it.

    For each state, ``totals`` is the number of observations and ``varieties`` the number of distinct symbols.
    ``discount`` is subtracted from each distinct symbol's count; that mass, plus ``strength`` pseudo-counts, is
    redistributed according to the parent's distribution. The root uses the vocabulary's run-length encoded counts.
    """

    contexts: ContextTree
    totals: np.ndarray
    varieties: np.ndarray
    discount: float
    strength: float
    first_tokens: np.ndarray
    token_counts: np.ndarray

    def at_root(self, symbols: np.ndarray, left_out: int = 0) -> np.ndarray:
        counts = self._listed_counts.take(symbols, mode="clip")
        rare = np.flatnonzero(symbols >= _LISTED_TOKENS)
        counts[rare] = self.token_counts[
            np.searchsorted(self.first_tokens, symbols[rare], "right") - 1
        ]
        return (counts + (1 - left_out)) / (
            self.totals[ROOT] + self.varieties[ROOT] + 1
        )

    @cached_property
    def _listed_counts(self) -> np.ndarray:
        return np.repeat(
            self.token_counts,
            np.diff(self.first_tokens.clip(max=_LISTED_TOKENS), append=_LISTED_TOKENS),
        )

    def chances(
        self, counts: Counts, symbols: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return the probability of each symbol given its state. ``left_out=1`` gives the leave-one-out estimate."""
        suffixes = [states]
        for _ in range(self.contexts.depth - 1):
            suffixes.append(self.contexts.parents[suffixes[-1]])
        probs = self.at_root(symbols, left_out)
        for suffix in reversed(suffixes):
            rows = np.flatnonzero(suffix != ROOT)
            pair_counts = counts.at(symbols[rows], suffix[rows])
            nodes = suffix[rows]
            discounted_probs, backoff = self.blend(
                pair_counts, self.totals[nodes], self.varieties[nodes], left_out
            )
            probs[rows] = discounted_probs + backoff * probs[rows]
        return probs

    def blend(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        n_distinct: np.ndarray,
        left_out: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted probability of a symbol seen ``counts`` times, and the weight for backing off."""
        adjusted_counts = counts - left_out
        denominator = totals - left_out + self.strength
        backoff_mass = self.strength + self.discount * (
            n_distinct - left_out * (adjusted_counts == 0)
        )
        return (
            np.maximum(adjusted_counts - self.discount, 0) / denominator,
            backoff_mass / denominator,
        )
