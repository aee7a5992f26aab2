"""Word shingle sets, exact Jaccard similarity and MinHash signatures (Broder, 1997)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pickwise.llm.arrays import combine_hashes, sizes_to_group_ids, mix64
from pickwise.llm.words import TokenizedTexts, compute_shingle_sets

_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard similarity of at least ``percent`` over shingles of ``shingle_words`` words.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words`` yields one shingle.
    A text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"shingles need a word or more, and percent must be in 1..100: {self}"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets into them."""
        return compute_shingle_sets(
            TokenizedTexts.of(texts, lower=True), self.shingle_words
        )

    def alike(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs whose exact Jaccard similarity meets the threshold. Intended for a few hundred texts."""
        hashes, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        _, shingle_ids, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        rows = sizes_to_group_ids(sizes)[is_shared]
        columns = np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]] - 1

        n_columns = np.count_nonzero(doc_freqs > 1)
        block_width = max(1, _MATRIX_CELLS // len(texts))
        intersection = np.zeros((len(texts), len(texts)))
        for block_start in range(0, n_columns, block_width):
            in_block = (columns >= block_start) & (columns < block_start + block_width)
            incidence = np.zeros(
                (len(texts), min(block_width, n_columns - block_start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - block_start] = 1
            intersection += incidence @ incidence.T
        union = sizes[:, None] + sizes - intersection
        return np.nonzero(
            np.triu(
                (intersection > 0) & (100 * intersection >= self.percent * union), 1
            )
        )


def signatures(
    hashes: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Compute the MinHash signature matrix, with a row per permutation and a column per set. Empty sets get zeros.

    The permutations are x -> a * x + b modulo 2 ** 64 with odd a, the universal multiply-add family. They are fixed, so
    signatures are comparable across jobs.
    """
    coefficients = mix64(np.arange(2 * permutations)).view(np.uint64).reshape(-1, 2)
    non_empty = np.flatnonzero(np.diff(offsets))
    minhashes = np.zeros((permutations, len(offsets) - 1), np.uint64)
    permuted = np.empty(len(hashes), np.uint64)
    for row, (multiplier, increment) in zip(minhashes, coefficients):
        np.multiply(hashes.view(np.uint64), multiplier | 1, out=permuted)
        permuted += increment
        row[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
    return minhashes.view(np.int64)


def band_hashes(minhashes: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` consecutive signature rows, returning a row per band and a column per set."""
    hashes = mix64(minhashes[::rows_per_band])
    for row in range(1, rows_per_band):
        hashes = combine_hashes(hashes, minhashes[row::rows_per_band])
    return hashes
