"""MinHash fingerprints: compact strings for estimating text similarity without the original texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pickwise.llm.arrays import sizes_to_offsets, mix64
from pickwise.llm.grouping import cluster_similar_documents
from pickwise.llm.minhash import Similarity, signatures
from pickwise.llm.tasks import apply_text_udf
from pickwise.llm.words import TokenizedTexts, cut, shingles, to_utf8_buffer

# Each MinHash value is stored as a 16-bit hash, giving a collision probability of 1 in 65,536.
_DIGITS = 4


@dataclass(frozen=True)
class StandardBanding:
    """Standard LSH banding: each of the ``bands`` groups of ``rows`` MinHash values keys one hash table."""

    bands: int
    rows: int = 5

    @classmethod
    def for_similarity(
        cls, similarity: Similarity, max_miss_rate: float = 5e-5, rows: int = 5
    ) -> StandardBanding:
        """Choose the fewest bands with a false negative rate of at most ``max_miss_rate`` at the threshold."""
        mismatch_prob = 1 - (similarity.percent / 100) ** rows
        return cls(
            math.ceil(math.log(max_miss_rate, mismatch_prob)) if mismatch_prob else 1,
            rows,
        )

    @property
    def tables(self) -> int:
        return self.bands

    def table_keys(self, band_hashes: Column) -> Column:
        return band_hashes


def fingerprint(
    text: Column, shingle_words: int = 5, permutations: int = 125
) -> Column:
    """Compute a MinHash fingerprint of the full text, with four hex digits per permutation. Requires no shuffle.

    The fingerprint depends only on the ASCII-lowercased words, so it is deterministic across rows and jobs. Null texts
    and texts without words get an empty fingerprint. Empty input produces empty output.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles(TokenizedTexts.of(texts, lower=True), shingle_words)
        has_words = np.diff(offsets) > 0
        minhashes = mix64(signatures(hashes, offsets, permutations)[:, has_words])
        hex_digits = minhashes.T.astype(">u2").tobytes().hex().encode()
        return cut(
            hex_digits, sizes_to_offsets(has_words) * _DIGITS * permutations
        ).cast(pa.string())

    return apply_text_udf(text, compute_fingerprints, "string")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of MinHash values that match between two fingerprints.

    Two empty or null fingerprints score 1. Fingerprints of different lengths, such as empty and non-empty, score 0.
    """
    return arrow_udf(_agreement, "double")(left, right)


def cluster_by_fingerprint(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

    Documents are joined on their signature bands and match if the Jaccard similarity of their full shingle sets meets
    the threshold. Null and empty texts never match. Rows with the same id count as one document, and rows with a null
    id get a null ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    return cluster_similar_documents(
        docs, similarity, StandardBanding.for_similarity(similarity)
    )


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    left_sizes, right_sizes = (
        np.diff(to_utf8_buffer(side)[1]) for side in (left, right)
    )
    similarities = ((left_sizes == 0) & (right_sizes == 0)).astype(float)
    for size in set(left_sizes.tolist()) - {0}:
        rows = np.flatnonzero((left_sizes == size) & (right_sizes == size))
        left_hashes, right_hashes = (
            np.frombuffer(to_utf8_buffer(side.take(rows))[0], f"u{_DIGITS}")
            for side in (left, right)
        )
        similarities[rows] = (
            (left_hashes == right_hashes).reshape(-1, size // _DIGITS).mean(axis=1)
        )
    return pa.array(similarities)
