"""Assign token ids to all words in a corpus by descending frequency, so that a token takes about two bytes.

The vocabulary stays in a distributed table, in which each shard of texts looks up its distinct words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod

from pickwise.llm.arrays import (
    sizes_to_offsets,
    factorize,
    flat,
    index_in,
    list_sizes,
    lists,
)
from pickwise.llm.parcels import (
    PayloadLayout,
    group_by_destination,
    restore_request_order,
)
from pickwise.llm.tasks import (
    Shards,
    rebatch_by_text_size,
    shuffle_file_cleanup,
    materialize,
)
from pickwise.llm.words import TokenizedTexts
from pickwise.operators.ordering import rank_within_groups

# Reserved token ids for end-of-text and out-of-vocabulary words. Word ids start at 2.
END, UNKNOWN = 0, 1

# Every sender writes to every bucket, so a small corpus is split into no more than this many groups.
MIN_GROUPS = 8

_ENCODED_SCHEMA = "shard bigint, doc_ids array<bigint>, tokens binary"
_WORDS_PER_BUCKET = 2**18
_LOOKUP_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A lookup ``table`` mapping each hashed ``word`` to its ``token`` id.

    Ids are ordered by frequency, so counts are run-length encoded outside the table: the run starting at ``firsts[i]``
    has count ``counts[i]``. A corpus of N words has fewer than sqrt(2N) distinct counts.
    """

    table: DataFrame
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, chunk_bytes: int) -> Vocabulary:
        """Build a vocabulary from the ``text`` column, splitting on ASCII whitespace and lowercasing A to Z."""

        def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_text_size(batches, chunk_bytes):
                hashes = np.concatenate(
                    [
                        TokenizedTexts.of(part["text"], lower=True).hashes
                        for part in rebatch_by_text_size([chunk])
                    ]
                )
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["word", "count"]
                )

        by_word = texts.mapInArrow(count_words, "word bigint, count bigint").groupBy(
            "word"
        )
        with shuffle_file_cleanup(texts.sparkSession):
            ranked = rank_within_groups(
                materialize(by_word.agg(F.sum("count").alias("count")), "words"),
                [desc("count"), "word"],
            )
            histogram = ranked.groupBy("count").agg(count("*").alias("words")).toArrow()
        histogram = histogram.sort_by([("count", "descending")])
        table = ranked.select("word", (col("place") + UNKNOWN).alias("token"))
        counts = np.concatenate(
            [[texts.count(), 0], histogram["count"].to_numpy(), [0]]
        )
        return cls(
            table, sizes_to_offsets(np.append([1, 1], histogram["words"])), counts
        )

    @property
    def token_bytes(self) -> int:
        return math.ceil(int(self.firsts[-1]).bit_length() / 8)

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.firsts) @ self.counts[:-1])

    def first_rarer_than(self, threshold: float) -> int:
        """Return the token id from which all words occur fewer than ``threshold`` times."""
        return int(self.firsts[2 + np.count_nonzero(self.counts[2:-1] >= threshold)])

    def encode(self, docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
        """Return a table of ``doc_ids`` and packed ``tokens`` per ``shard``, and the total text size in bytes."""
        shards = Shards.of(docs, shard_bytes, MIN_GROUPS)
        layout = PayloadLayout([self.token_bytes])
        n_buckets = max(
            MIN_GROUPS,
            math.ceil(
                self.firsts[-1] / _WORDS_PER_BUCKET + shards.n_bytes / _LOOKUP_BYTES
            ),
        )

        def hash_words(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            parts = (
                TokenizedTexts.of(chunk["text"], lower=True)
                for chunk in rebatch_by_text_size(docs.to_batches())
            )
            return tuple(
                map(
                    np.concatenate,
                    zip(*((words.hashes, words.counts) for words in parts)),
                )
            )

        def build_requests(shard: int, docs: pa.Table) -> pa.Table:
            words, _ = np.unique(hash_words(docs)[0], return_counts=True)
            order, bucket_ids, offsets = group_by_destination(words % n_buckets)
            shard_ids = np.full(len(bucket_ids), shard)
            return pa.table(
                {
                    "shard": shard_ids,
                    "bucket": bucket_ids,
                    "words": lists(offsets, words[order]),
                }
            )

        def lookup_tokens(requests: pa.Table, vocab: pa.Table) -> pa.Table:
            tokens = np.append(vocab["token"], UNKNOWN)[
                index_in(flat(requests["words"]), vocab["word"].to_numpy())
            ]
            payloads = layout.pack(
                [tokens], sizes_to_offsets(list_sizes(requests["words"]))
            )
            return pa.table(
                {
                    "shard": requests["shard"],
                    "bucket": requests["bucket"],
                    "tokens": payloads,
                }
            )

        def encode_shard(shard: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
            hashes, counts = hash_words(docs)
            words, codes = factorize(hashes)
            (token_ids,), _ = layout.unpack(responses.sort_by("bucket")["tokens"])
            tokens = np.insert(
                restore_request_order(token_ids, words % n_buckets)[codes],
                np.cumsum(counts),
                END,
            )
            doc_ids = lists([0, len(docs)], docs["doc_id"].combine_chunks())
            payload = layout.pack([tokens], sizes_to_offsets([len(tokens)]))
            return pa.table({"shard": [shard], "doc_ids": doc_ids, "tokens": payload})

        requests = shards.each(
            build_requests, "shard bigint, bucket bigint, words array<bigint>"
        ).groupBy("bucket")
        vocab = self.table.withColumn("bucket", pmod("word", lit(n_buckets))).groupBy(
            "bucket"
        )
        responses = requests.cogroup(vocab).applyInArrow(
            lookup_tokens, "shard bigint, bucket bigint, tokens binary"
        )
        return (
            materialize(
                shards.each_with(responses, encode_shard, _ENCODED_SCHEMA), "tokens"
            ),
            shards.n_bytes,
        )
