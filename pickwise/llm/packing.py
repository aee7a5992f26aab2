"""Pack tokenized documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011)."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from pickwise.llm.arrays import sizes_to_group_ids, concat_ranges
from pickwise.llm.tasks import (
    rebatch_by_text_size,
    select_id_and_text,
    total_text_bytes,
)
from pickwise.llm.tokens import TextEncoder

# Tokenize in large batches: the larger the batch, the lower the fraction of previously unseen words.
_TOKENIZED_BYTES = 12 * 2**20
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PACKING_HEURISTICS = ("residual_norm", "dot_product")


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits, and the heuristic for choosing among the sequences that can fit a piece.

    A piece of n tokens consumes n ``tokens``, one of ``documents`` and n * n of ``attention``. The last two default to
    the maximum the token limit allows. Each dimension is normalized by its limit and weighted by ``weights``.
    The 'residual_norm' ``rule`` minimizes the norm of the capacity remaining after placement; 'dot_product' minimizes
    the dot product of the remaining capacity and the piece's demand.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual_norm"

    def __post_init__(self):
        if self.limits.min() < 1 or self.rule not in _PACKING_HEURISTICS:
            raise ValueError(
                f"limits must be positive and the rule one of {_PACKING_HEURISTICS}: {self}"
            )

    @property
    def limits(self) -> np.ndarray:
        max_documents = self.tokens if self.documents is None else self.documents
        return np.array(
            [
                self.tokens,
                max_documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    eos_token_id: int = 2,
    capacity: Capacity = Capacity(),
    pool_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and assign each piece to a sequence and offset.

    A document is split only if it exceeds the sequence capacity; every piece but the first then has the maximum length.
    Output columns are ``doc_id``, ``piece`` (0-based), ``start`` (within the document), ``length``, ``ids``
    (little-endian 32-bit), ``sequence_id`` and ``offset``. Pieces are hash-partitioned into pools of about
    ``pool_bytes`` of text, which are packed in parallel. Each pool wastes about one sequence of capacity.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed normally. Ties are
    broken by smallest id for pieces and by creation order for sequences. Other columns are ignored, and empty input
    produces empty output. The tokenizer defaults to byte_bpe_50k.json in the ``TOKENIZER_DIR`` directory.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    docs = select_id_and_text(docs)
    n_pools = max(1, math.ceil(total_text_bytes(docs) / pool_bytes))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_size(batches, _TOKENIZED_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            yield _split_into_pieces(
                batch["doc_id"],
                *encoder.encode(batch["text"]),
                eos_token_id,
                capacity.longest_piece,
            )

    pieces = docs.withColumn("text", make_valid_utf8("text")).mapInArrow(
        tokenize, _PIECES_SCHEMA
    )
    # Salt with the partition id to spread duplicate rows. Unlike a random salt, it is stable across task retries.
    pool_id = pmod(
        xxhash64("doc_id", "piece", "length", spark_partition_id()), lit(n_pools)
    )
    pools = pieces.withColumn("pool", pool_id).groupBy("pool")
    return pools.applyInArrow(
        lambda pool: _pack_pool(pool, capacity),
        f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint",
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output by sequence into ``ids`` and the per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", token_ids.alias("ids"), doc_ids, lengths)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order, returning each one's sequence id (the index of the sequence's first piece) and offset."""
    limits = capacity.limits.astype(float)
    weights = np.array(capacity.weights) / limits**2
    sequence_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    remaining = np.empty((3, len(lengths)))
    bin_ids = []
    for piece_index in np.flatnonzero(lengths < capacity.tokens).tolist():
        length = float(lengths[piece_index])
        demand = np.array([length, 1, length**2])
        feasible_bins = np.flatnonzero(
            (remaining[:, : len(bin_ids)] >= demand[:, None]).all(axis=0)
        )
        if not len(feasible_bins):
            best_bin = len(bin_ids)
            remaining[:, best_bin] = limits
            bin_ids.append(piece_index)
        elif capacity.rule == "residual_norm":
            best_bin = feasible_bins[
                (
                    weights @ (remaining[:, feasible_bins] - demand[:, None]) ** 2
                ).argmin()
            ]
        else:
            best_bin = feasible_bins[
                ((weights * demand) @ remaining[:, feasible_bins]).argmin()
            ]
        sequence_ids[piece_index], offsets[piece_index] = (
            bin_ids[best_bin],
            limits[0] - remaining[0, best_bin],
        )
        remaining[:, best_bin] -= demand
    return sequence_ids, offsets


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    eos_token_id: int,
    max_length: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // max_length)
    doc_indices = sizes_to_group_ids(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    # Group the token id bytes by position (byte stream split) and compress them, which nearly halves the shuffle size.
    compress = zstandard.ZstdCompressor(level=1).compress
    pieces = np.split(
        token_ids.view(np.uint8).reshape(-1, 4), np.cumsum(ends - starts)
    )[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.array(
                [compress(piece.T.tobytes()) for piece in pieces], pa.binary()
            ),
        }
    )


def _pack_pool(pool: pa.Table, capacity: Capacity) -> pa.Table:
    pool = pool.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "ids")),
        ]
    )
    local_sequence_ids, offsets = best_fit(pool["length"].to_numpy(), capacity)
    decompress = zstandard.ZstdDecompressor().decompress
    token_ids = [
        np.frombuffer(decompress(piece), np.uint8).reshape(4, -1).T.tobytes()
        for piece in pool["ids"].to_pylist()
    ]
    sequence_ids = (pool["pool"].to_numpy() << 32) + local_sequence_ids
    passthrough_columns = {
        name: pool[name] for name in ("doc_id", "piece", "start", "length")
    }
    return pa.table(
        passthrough_columns
        | {
            "ids": pa.array(token_ids, pa.binary()),
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
