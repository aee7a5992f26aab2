"""Tree aggregation for one training pass: reduce each partition to a few vectors, then sum them across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KeyedVectors = Iterable[tuple[int, np.ndarray]]

# Approximate maximum number of partial sums sent to one task or the driver; beyond this, use tree aggregation.
FAN_IN = 32
_SCHEMA = "key int, vector binary"


def sum_over_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], KeyedVectors],
    fan_in: int = FAN_IN,
) -> dict[int, np.ndarray]:
    """Apply ``summarize`` to each partition of ``df`` and sum the resulting vectors by key."""
    sums_df = df.mapInArrow(
        lambda batches: _encode(_sum_by_key(summarize(batches))), _SCHEMA
    )
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        sums_df = sums_df.repartition(num_partitions).mapInArrow(
            lambda batches: _encode(_sum_by_key(_decode(batches))), _SCHEMA
        )
    return _sum_by_key(_decode(sums_df.toArrow().to_batches()))


def _sum_by_key(vectors: KeyedVectors) -> dict[int, np.ndarray]:
    sums = {}
    for key, vector in vectors:
        sums[key] = sums.get(key, 0) + vector.astype(np.float64, copy=False)
    return sums


def _encode(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for key, vector in sums.items():
        yield pa.record_batch(
            {"key": pa.array([key], pa.int32()), "vector": pa.array([vector.tobytes()])}
        )


def _decode(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
    for batch in batches:
        for key, vector in zip(batch["key"].to_pylist(), batch["vector"]):
            yield key, np.frombuffer(vector.as_buffer())
