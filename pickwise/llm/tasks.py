"""Helpers for passing texts to Python workers in size-bounded batches and materializing intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from pickwise.llm.arrays import sizes_to_offsets, run_start_mask
from pickwise.session import configured, new_scratch_path

# Bytes of text per NumPy chunk: large enough to amortize call overhead, small enough to fit in the CPU caches.
CHUNK_BYTES = 2**19

# Added to each row's text size, so that a large number of empty texts isn't treated as a small batch.
_ROW_OVERHEAD_BYTES = 64
_MAX_BITSET_WORDS = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name longer than any in ``df``, so it can't collide with them."""
    return "_" * (1 + max(map(len, df.columns)))


def slices_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group items into slices of about ``target_size``. Items are never split; empty input returns one empty slice."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size))
    return [
        slice(start, end)
        for start, end in pairwise([0, *starts[1:].tolist(), len(sizes)])
    ]


def text_chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` of ``text`` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_chunk_slices(batch["text"], chunk_bytes)
    )


def apply_text_udf(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF that is evaluated once, however often it is referenced."""

    def process_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in text_chunk_slices(texts)]
        )

    return arrow_udf(process_in_chunks, result_type).asNondeterministic()(
        text.cast("string")
    )


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of all texts plus per-row overhead, which determines the number of shards."""
    return (
        df.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def group_count(
    spark: SparkSession,
    total_size: float,
    group_size: int,
    min_groups: int | None = None,
) -> int:
    """Return the number of groups needed to limit each to about ``group_size``.

    The result is at least ``min_groups``, which defaults to the number of shuffle partitions.
    """
    return max(
        min_groups or int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / group_size),
    )


@dataclass(frozen=True)
class Shards:
    """Documents partitioned into shards that each fit in a task. All steps of a query reuse one shuffle of the texts.

    Shard ids are only valid within that query: another may split the input differently, e.g. after executor loss.
    """

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(
        cls, docs: DataFrame, shard_bytes: int, min_shards: int | None = None
    ) -> Shards:
        """Shard documents by a hash of the row and its partition id, which spreads duplicates and is stable on retry.

        Small inputs are still split into ``min_shards`` shards, by default one per shuffle partition.
        """
        docs = select_id_and_text(docs)
        n_bytes = total_text_bytes(docs)
        n_shards = group_count(docs.sparkSession, n_bytes, shard_bytes, min_shards)
        shard = pmod(
            xxhash64("doc_id", octet_length("text"), spark_partition_id()),
            lit(n_shards),
        )
        return cls(
            docs.withColumn("shard", shard).repartition("shard"), n_shards, n_bytes
        )

    def each(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(shard, docs)`` to every shard."""
        return self._grouped().applyInArrow(
            lambda key, docs: func(key[0].as_py(), docs), schema
        )

    def each_with(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``messages`` on ``shard`` and apply ``func(shard, docs, rows)`` to each group."""
        cogrouped = self._grouped().cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda key, docs, rows: func(key[0].as_py(), docs, rows), schema
        )

    def _grouped(self):
        # Assign new attribute ids to avoid an ambiguous self-join with messages derived from these shards.
        return self.rows.toDF(*self.rows.columns).groupBy("shard")


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes a query's shuffle files as soon as the query finishes."""
    return configured(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder, where it survives executor loss, and read it back.

    The shuffle files of the write are never read again, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, purpose)
    with shuffle_file_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def prefilter_by_ids(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Cheaply filter ``docs`` to ``target_ids`` before a join, without shuffling them. False positives are possible.

    Broadcasts a bitset of at most ``_MAX_BITSET_WORDS`` words, so a very large id set only adds false positives.
    """
    word_index = pmod(shiftright(xxhash64("doc_id"), 6), lit(_MAX_BITSET_WORDS))
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bitset = target_ids.groupBy(word_index.alias("_cell")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return docs.join(
        broadcast(bitset),
        (word_index == col("_cell")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )
