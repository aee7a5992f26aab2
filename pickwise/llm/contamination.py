"""Detect benchmark contamination by n-gram overlap, so that evaluation data doesn't leak into training data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from pickwise.llm.arrays import (
    run_start_mask,
    covered,
    sizes_to_group_ids,
    concat_ranges,
)
from pickwise.llm.tasks import total_text_bytes, text_chunk_slices
from pickwise.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, compute_ngram_hashes
from pickwise.llm.wu_manber import WuManber
from pickwise.session import new_scratch_path
from pickwise.sources.folders import Folder

# Texts are searched in chunks. A multi-block benchmark is loaded once per _PORTIONS_PER_LOAD chunks.
_SEARCHED_BYTES = 4 * 2**20
_PORTIONS_PER_LOAD = 16
_CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, hits array<struct<start bigint, end bigint>>, item_ids array<string>,"
    " contaminated boolean"
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 * 2**20,
    column: str = "contamination",
) -> DataFrame:
    """Add a ``column`` describing the overlap of each full ``text`` with the ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Every n-gram of
    ``window`` words in an item is searched for; shorter items must match in full. The struct holds ``n_words``,
    ``n_hit`` (the number of matched words), the matched spans as ``hits``, the sorted distinct ``item_ids`` as strings,
    and ``contaminated``, which is true if at least one word and at least ``min_percent`` percent of the words match.

    Documents aren't shuffled. The benchmark is written to the shared folder in blocks of about ``block_bytes``, and
    each task loads one block at a time.

    Null and empty texts have no words, in either input. Each row is searched independently, including duplicate rows
    and null ids, and other columns are preserved. Items with identical text are all listed; an item with a null id
    matches but isn't listed.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    folder, filenames = _write_blocks(benchmark, block_bytes)

    def load_blocks() -> Iterator[_BenchmarkBlock]:
        return (
            _BenchmarkBlock(
                pq.ParquetFile(pa.BufferReader(folder.read(name))).read(), window
            )
            for name in filenames
        )

    def detect_contamination(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_blocks = list(load_blocks()) if len(filenames) == 1 else None
        for texts in batches:
            chunks = (texts[rows] for rows in text_chunk_slices(texts, _SEARCHED_BYTES))
            groups = batched(chunks, 1 if cached_blocks else _PORTIONS_PER_LOAD)
            accumulators = (
                acc
                for group in groups
                for acc in _search_blocks(group, cached_blocks or load_blocks())
            )
            yield pa.concat_arrays([acc.findings(min_percent) for acc in accumulators])

    return docs.withColumn(
        column,
        arrow_udf(detect_contamination, _CONTAMINATION_SCHEMA).asNondeterministic()(
            col("text").cast("string")
        ),
    )


def _write_blocks(benchmark: DataFrame, block_bytes: int) -> tuple[Folder, list[str]]:
    spark = benchmark.sparkSession
    folder = Folder.at(spark, new_scratch_path(spark, "benchmark"))
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    block_id = pmod(
        xxhash64("item_id", "text"),
        lit(max(1, math.ceil(total_text_bytes(items) / block_bytes))),
    )

    def write_block(rows: pa.Table) -> pa.Table:
        filename = f"{rows['block'][0].as_py()}.parquet"
        folder.write_parquet(filename, rows)
        return pa.table({"name": [filename]})

    files = (
        items.distinct()
        .withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(write_block, "name string")
    )
    return folder, [row.name for row in files.collect()]


class _BenchmarkBlock:
    """Search indexes for a block of items: one per n-gram length, so that short items don't slow down the rest."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts.of(
            items["text"].combine_chunks(), LETTERS_AND_DIGITS, lower=True
        )
        lengths = np.minimum(words.counts, window)
        self.item_ids = items["item_id"].to_pylist()
        self.tables = [
            _WindowIndex(words, lengths == length, length)
            for length in set(lengths.tolist()) - {0}
        ]


class _WindowIndex:
    """An inverted index from the distinct n-grams of one length to the items that contain them."""

    def __init__(self, words: TokenizedTexts, item_mask: np.ndarray, length: int):
        counts = np.where(item_mask, words.counts - length + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        items = sizes_to_group_ids(counts)
        hashes = compute_ngram_hashes(words.hashes, length)[starts]
        order = np.argsort(hashes, kind="stable")
        order = order[run_start_mask(hashes[order]) | run_start_mask(items[order])]
        self._items = items[order]
        self._firsts = np.flatnonzero(run_start_mask(hashes[order]))
        self._sizes = np.diff(self._firsts, append=len(order))
        self.matcher = WuManber(words, starts[order[self._firsts]], length)

    def items_of(self, pattern_ids: np.ndarray) -> list[int]:
        pattern_ids = np.unique(pattern_ids)
        return np.unique(
            self._items[
                concat_ranges(self._firsts[pattern_ids], self._sizes[pattern_ids])
            ]
        ).tolist()


class _HitAccumulator:
    """Accumulates the matches for a chunk of texts across benchmark blocks."""

    def __init__(self, texts: pa.Array):
        self._words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS, lower=True)
        self._is_hit = np.zeros(len(self._words), bool)
        self._item_ids = [set() for _ in range(len(texts))]

    def add(self, block: _BenchmarkBlock) -> None:
        for ngram_index in block.tables:
            starts, pattern_ids = ngram_index.matcher.search(self._words)
            self._is_hit |= covered(
                len(self._words), starts, starts + ngram_index.matcher.length
            )
            order = np.argsort(starts)
            offsets = np.searchsorted(starts[order], self._words.bounds)
            for row in np.flatnonzero(np.diff(offsets)).tolist():
                items = ngram_index.items_of(
                    pattern_ids[order[offsets[row] : offsets[row + 1]]]
                )
                self._item_ids[row].update(block.item_ids[item] for item in items)

    def findings(self, min_percent: int) -> pa.StructArray:
        n_words = self._words.counts
        n_hit = self._words.count_where(self._is_hit)
        fields = {
            "n_words": n_words,
            "n_hit": n_hit,
            "hits": self._words.runs(self._is_hit),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in self._item_ids], pa.list_(pa.string())
            ),
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
        }
        return pa.record_batch(fields).to_struct_array()


def _search_blocks(
    chunks: Iterable[pa.Array], blocks: Iterable[_BenchmarkBlock]
) -> list[_HitAccumulator]:
    accumulators = [_HitAccumulator(texts) for texts in chunks]
    for block in blocks:
        for acc in accumulators:
            acc.add(block)
    return accumulators
