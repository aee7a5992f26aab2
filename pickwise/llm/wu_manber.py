"""Word-level multi-pattern search using the Wu-Manber algorithm (1994)."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from pickwise.llm.arrays import combine_hashes, covered, concat_ranges
from pickwise.llm.tasks import slices_by_size
from pickwise.llm.words import TokenizedTexts

# The input is split into lanes of this many words. Each lane has its own cursor, so numpy can advance them all at once.
_LANE_WORDS = 128
_COMPARISONS = 2**20


class WuManber:
    """Matcher for patterns of a fixed ``length``, specified by their start indices in ``source``."""

    def __init__(self, source: TokenizedTexts, starts: np.ndarray, length: int):
        self._source = source
        self._starts = starts
        self.length = length
        self._block = min(3, (length + 3) // 4)
        self._suffix = length - self._block
        self._slots = 1 << max(16, (16 * len(starts)).bit_length())

        # Shift table: how far a window can advance, given its last block, without skipping a match.
        self._shifts = np.full(self._slots, min(self._suffix + 1, 255), np.uint8)
        # Overlapping patterns share their blocks, so each block is hashed once.
        block_starts = np.flatnonzero(
            covered(len(source), starts, starts + self._suffix + 1)
        )
        slots = self._slot(source, block_starts)
        first_block_indices = np.searchsorted(block_starts, np.sort(starts))
        for offset in range(self._suffix + 1):
            self._shifts[slots[first_block_indices + offset]] = min(
                self._suffix - offset, 255
            )

        keys = self._bucket_keys(source, starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern index of every match. Matches never cross text boundaries."""
        candidates = self.stops(words)
        keys = self._bucket_keys(words, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        matches = [
            self._confirm(
                words,
                np.repeat(candidates[chunk], sizes[chunk]),
                self._by_key[concat_ranges(bucket_starts[chunk], sizes[chunk])],
            )
            for chunk in slices_by_size(sizes, _COMPARISONS)
        ]
        return tuple(map(np.concatenate, zip(*matches)))

    def stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start indices of windows the shift table can't rule out. Skipped words are not hashed."""
        last_start = len(words) - self.length
        cursors = np.arange(0, last_start + 1, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, last_start + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slot(words, cursors + self._suffix)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        candidates = np.concatenate(candidates)
        return candidates[
            candidates + self.length
            <= words.bounds[np.searchsorted(words.bounds, candidates, "right")]
        ]

    def _confirm(
        self, words: TokenizedTexts, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for offset in range(self.length):
            is_match = pc.equal(
                words.strings(starts + offset),
                self._source.strings(self._starts[pattern_ids] + offset),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return a composite bucket key per window: the hash of its last block, then the hash of its first."""
        return self._slot(words, starts + self._suffix) * self._slots + self._slot(
            words, starts
        )

    def _slot(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        hashes = words.hashes_at(
            (starts + np.arange(self._block)[:, None]).ravel()
        ).reshape(self._block, -1)
        block_hashes = hashes[0]
        for word_hashes in hashes[1:]:
            block_hashes = combine_hashes(block_hashes, word_hashes)
        return (block_hashes >> 32) & (self._slots - 1)
