"""BM25 search with integer scores, so that rankings are reproducible across machines.

The inverted index is sharded by document. Each shard holds the posting lists for a few thousand documents and is built
by the task that reads them, so its lists stay short even for frequent terms. A search uses ``range_maxima`` to find
each query's top-k documents per shard, and Spark merges them into the global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    log,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    translate,
    xxhash64,
)

from pickwise.llm.arrays import sizes_to_offsets, flat, list_sizes, lists
from pickwise.llm.range_maxima import ImpactLists
from pickwise.llm.tasks import (
    rebatch_by_text_size,
    group_count,
    select_id_and_text,
    slices_by_size,
    materialize,
)
from pickwise.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from pickwise.session import new_scratch_path
from pickwise.sources.folders import Folder

# Each row is a term's posting list in one shard: shard-local document indices and term frequencies. The row with the
# empty term holds document metadata: ids in ascending order, with the document lengths stored in `counts`.
_POSTINGS_SCHEMA = "shard bigint, term binary, size int, docs array<int>, counts array<int>, doc_ids array<bigint>"
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SHARD_BYTES = 10 * 2**20

# Number of query terms a task looks up in its shard, and number whose intervals are processed per batch.
BLOCK_TERMS = 50_000
_OPEN_TERMS = 1024


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent.

    Given N documents with L terms in total, a term with document frequency df has the IDF weight
    floor(1000 ln((2 N + 2) / (2 df + 1))). With term frequency tf in a document of length n, its impact is
    10^9 tf // (1000 tf + k1 (100 - b + b n N // L)).
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(f"k1 can't be negative, and b must be in 0..100: {self}")

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_indices: np.ndarray,
        doc_lengths: np.ndarray,
        n_docs: int,
        n_terms: int,
    ):
        # Use Python integers: the product can overflow 64 bits for a long document in a large corpus.
        length_norms = (
            100
            - self.b
            + (doc_lengths.astype(object) * (self.b * n_docs) // n_terms).astype(
                np.int64
            )
        )
        term_freqs = term_freqs.astype(np.int64)
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1 * length_norms[doc_indices])
        )


@dataclass(frozen=True)
class LexicalIndex:
    """Inverted index of ``n_docs`` documents and ``n_terms`` total terms, as ``n_shards`` shards of posting lists."""

    lists: DataFrame
    n_shards: int
    n_docs: int
    n_terms: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load the index that ``build_index`` wrote to ``path``."""
        postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(str(path))
        n_terms = aggregate(
            "counts", lit(0).cast("bigint"), lambda acc, count: acc + count
        )
        totals = (
            postings.where(col("term") == b"")
            .agg(F.count("*"), F.sum("size"), F.sum(n_terms))
            .first()
        )
        return cls(postings, *(total or 0 for total in totals))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25 = Bm25(),
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Return the top ``k`` documents per query ``text`` as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

        The score is the sum of weight times impact over the query's terms, including repeats. Only positive scores are
        returned. Ties are broken by ascending id, nulls first. Results are exact for any query count or length.

        Rows with the same ``item_id``, including null, form one query from their distinct texts. A query returns no
        rows if its text is null, empty or has no indexed terms, or if the index is empty. Other columns are ignored.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        spark = self.lists.sparkSession
        corpus_stats = (self.n_docs, self.n_terms)
        query_terms = materialize(self._weighted_terms(queries), "query-terms")
        n_blocks = max(1, math.ceil(query_terms.count() / block_terms))
        query_terms = query_terms.withColumn(
            "block", pmod(xxhash64("item_id"), lit(n_blocks)).cast("int")
        )
        # Tasks read their query block from shared storage, so queries are never collected to the driver.
        blocks_dir = Folder.at(spark, new_scratch_path(spark, "query-blocks"))
        query_terms.repartition("block").write.partitionBy("block").parquet(
            blocks_dir.uri
        )

        def search_shard(key: tuple, postings: pa.Table) -> pa.Table:
            block_dir = blocks_dir / f"block={key[1].as_py()}"
            return (
                _search_shard(
                    postings, block_dir.read_parquet(), k, bm25, *corpus_stats
                )
                if len(postings) > 1
                else pa.table({})
            )

        block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
        doc_metadata = self.lists.where(col("term") == b"").withColumn(
            "block", block_ids
        )
        matched_postings = self.lists.join(
            query_terms.select("term", "block").distinct(), "term"
        ).unionByName(doc_metadata)
        # A group's cost depends on its queries rather than its byte size, so Spark must not coalesce the partitions.
        partitioned = matched_postings.repartition(
            group_count(spark, self.n_shards * n_blocks, 2), "shard", "block"
        )
        schema = f"item_id {query_terms.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
        hits = partitioned.groupBy("shard", "block").applyInArrow(search_shard, schema)
        # Spark also applies this limit before the shuffle, so each task emits at most k rows per query.
        rank = row_number().over(
            Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
        )
        return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
            col("rank") <= k
        )

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return each positive ``weight`` (IDF times query term frequency) by ``item_id`` and ``term``."""
        lowercased = translate(
            make_valid_utf8("text"), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
        )
        term = explode(
            regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0).cast("array<binary>")
        ).alias("term")
        texts = queries.select("item_id", "text").distinct()
        query_terms = materialize(
            texts.select("item_id", term).groupBy("item_id", "term").count(),
            "query-terms",
        )
        doc_freqs = (
            self.lists.join(query_terms.select("term").distinct(), "term")
            .groupBy("term")
            .agg(F.sum("size").alias("df"))
        )
        weight = floor(1000 * log((2 * self.n_docs + 2) / (2 * col("df") + 1))) * col(
            "count"
        )
        return (
            query_terms.join(doc_freqs, "term")
            .select("item_id", "term", weight.alias("weight"))
            .where("weight > 0")
        )


def build_index(
    docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
) -> LexicalIndex:
    """Build a full-text index of ``text`` in a new folder at ``path`` or in shared storage. Requires no shuffle.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased. Every row with at least
    one term counts as a document, including duplicate rows and null ids. Null and empty texts are skipped. Other
    columns are ignored, and empty input produces an empty index.
    """

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in enumerate(
            rebatch_by_text_size(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            columns = _build_posting_lists(
                shard.sort_by("doc_id", null_placement="at_start")
            )
            yield pa.record_batch(
                {"shard": np.full(len(columns["term"]), shard_id), **columns}
            )

    path = str(path or new_scratch_path(docs.sparkSession, "lexical-index"))
    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    texts.mapInArrow(build_shards, _POSTINGS_SCHEMA).write.parquet(
        path, compression="zstd"
    )
    return LexicalIndex.open(docs.sparkSession, path)


def _build_posting_lists(docs: pa.RecordBatch) -> dict[str, pa.Array]:
    """Build a shard's columns: the document metadata row, followed by the posting lists sorted by term."""
    words = TokenizedTexts.of(docs["text"], LETTERS_AND_DIGITS, lower=True)
    has_terms = words.counts > 0
    encoded = pc.dictionary_encode(words.strings(np.arange(len(words))))
    term_order = pc.sort_indices(encoded.dictionary).to_numpy()
    term_indices = 1 + np.argsort(term_order)[encoded.indices.to_numpy()]
    doc_indices = (np.cumsum(has_terms) - 1)[words.owners]
    postings, counts = np.unique(term_indices << 32 | doc_indices, return_counts=True)
    postings = np.append(np.arange(has_terms.sum()), postings)
    counts = np.append(words.counts[has_terms], counts)
    sizes = np.bincount(postings >> 32, minlength=1)
    return {
        "term": pa.concat_arrays(
            [pa.array([b""]), encoded.dictionary.take(term_order).cast(pa.binary())]
        ),
        "size": sizes.astype(np.int32),
        "docs": lists(sizes_to_offsets(sizes), postings.astype(np.int32)),
        "counts": lists(sizes_to_offsets(sizes), counts.astype(np.int32)),
        "doc_ids": lists(
            np.minimum(sizes_to_offsets(sizes), sizes[0]),
            docs["doc_id"].filter(has_terms),
        ),
    }


def _search_shard(
    postings: pa.Table,
    query_terms: pa.Table,
    k: int,
    bm25: Bm25,
    n_docs: int,
    n_terms: int,
) -> pa.Table:
    """Return the top ``k`` documents in one shard's ``postings`` for each query in the weighted ``query_terms``."""
    is_posting_list = pc.not_equal(postings["term"], b"")
    doc_metadata = postings.filter(pc.invert(is_posting_list))
    postings = postings.filter(is_posting_list)
    doc_indices = flat(postings["docs"])
    doc_lengths = flat(doc_metadata["counts"])
    impacts = bm25.impacts(
        flat(postings["counts"]), doc_indices, doc_lengths, n_docs, n_terms
    )
    index = ImpactLists(
        len(doc_lengths), list_sizes(postings["docs"]), doc_indices, impacts
    )

    query_terms = query_terms.append_column(
        "list", pc.index_in(query_terms["term"], postings["term"].combine_chunks())
    )
    query_terms = query_terms.filter(pc.is_valid(query_terms["list"])).sort_by(
        "item_id"
    )
    item_ids = pc.dictionary_encode(
        query_terms["item_id"].combine_chunks(), null_encoding="encode"
    )
    query_indices, list_indices, weights = (
        column.to_numpy()
        for column in (item_ids.indices, query_terms["list"], query_terms["weight"])
    )
    sizes = np.bincount(query_indices)
    batches = (
        slice(*sizes_to_offsets(sizes)[[batch.start, batch.stop]])
        for batch in slices_by_size(sizes, _OPEN_TERMS)
    )
    hits = [
        index.top(query_indices[batch], list_indices[batch], weights[batch], k)
        for batch in batches
    ]
    query_indices, doc_indices, scores = map(np.concatenate, zip(*hits))
    doc_ids = pc.list_flatten(doc_metadata["doc_ids"]).take(doc_indices)
    return pa.table(
        {
            "item_id": item_ids.dictionary.take(query_indices),
            "doc_id": doc_ids,
            "score": scores,
        }
    )
