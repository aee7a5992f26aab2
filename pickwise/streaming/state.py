"""Stateful streaming operators backed by Spark's keyed state.

A micro-batch only accesses the state of its own keys, so its cost doesn't grow with the stream's history.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pickwise.operators.columns import evaluate_once


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], memory: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row to arrive. Only the keys are stored in state.

    ``memory`` is an optional TTL, such as '30 days', measured from a key's arrival. It bounds state size by the arrival
    rate. The watermark uses processing time, so no row is ever late; a duplicate after the TTL is emitted again.
    """
    df = _deduplicate_within_batches(df, keys)
    if memory is None:
        return df.dropDuplicates(list(keys))
    watermarked = df.withColumn("_arrived_at", current_timestamp()).withWatermark(
        "_arrived_at", memory
    )
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_arrived_at")


def to_changelog(df: DataFrame, key: str, version: Column, bucket: Column) -> DataFrame:
    """Return a changelog of the latest row per ``key``, with ``sign`` 1 for a new row and -1 for the row it replaces.

    Sign-weighted sums over the changelog therefore equal sums over the latest rows. A row is ignored unless its integer
    ``version`` exceeds the one stored for its key. The state holds the latest row per key. Keys in the same ``bucket``
    share one state entry and one Python call, so the number of keys per bucket must be bounded.
    """

    def upsert(
        _bucket: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = {
            row_key: (row_version, row)
            for row_key, row_version, row in zip(*state.getOption or ())
        }
        updates = {}
        for pdf in pdfs:
            for row_key, row_version, row in zip(
                *(pdf[column].tolist() for column in ("key", "version", "row"))
            ):
                if (
                    current := updates.get(row_key) or stored.get(row_key)
                ) is None or row_version > current[0]:
                    updates[row_key] = row_version, row
        if updates:
            added = [row for _, row in updates.values()]
            retracted = [stored[k][1] for k in updates if k in stored]
            stored |= updates
            state.update((list(stored), *map(list, zip(*stored.values()))))
            yield pd.DataFrame(
                {
                    "row": added + retracted,
                    "sign": [1] * len(added) + [-1] * len(retracted),
                }
            )

    # Serialize rows as JSON to preserve nulls and 64-bit integers through pandas.
    serialized = df.select(bucket, key, version, to_json(struct("*"))).toDF(
        "block", "key", "version", "row"
    )
    state_schema = f"keys array<{df.schema[key].dataType.simpleString()}>, versions array<bigint>, rows array<string>"
    grouped = _deduplicate_within_batches(serialized, ["key"], "version").groupBy(
        "block"
    )
    changes = grouped.applyInPandasWithState(
        upsert,
        "row string, sign int",
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return evaluate_once(changes, parsed=from_json("row", df.schema)).select(
        "parsed.*", "sign"
    )


def emit_new_rows(df: DataFrame, key: str, version: str, digest: str) -> DataFrame:
    """Emit the rows that each ``version`` of a ``key`` adds, comparing rows by ``digest`` and counting duplicates.

    The nth occurrence of a digest is emitted only if no earlier version had that many. A key's rows must contain no
    nulls and fit in one task, as a single file's rows do. The state holds 8 bytes per emitted row.
    """

    def emit_unseen(
        _key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (seen,), incoming = state.getOption or ([],), pd.concat(pdfs, ignore_index=True)
        copies = pd.DataFrame(
            {
                "digest": incoming[digest],
                "copy": incoming.groupby([version, digest]).cumcount(),
            }
        )
        seen_counts = np.searchsorted(
            seen, copies["digest"], "right"
        ) - np.searchsorted(seen, copies["digest"])
        new_rows = incoming[(copies["copy"] >= seen_counts) & ~copies.duplicated()]
        if len(new_rows):
            state.update((sorted([*seen, *new_rows[digest].tolist()]),))
            yield new_rows

    state_schema = "digests array<bigint>"
    return df.groupBy(key).applyInPandasWithState(
        emit_unseen, df.schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], version: str | None = None
) -> DataFrame:
    """Deduplicate each Arrow batch on ``keys``, keeping a row with the highest ``version`` if one is given.

    Spark shuffles all input to a stateful operator. Deduplicating first stops a hot key from overloading one task.
    """
    # Use positional column names, since the caller's names may contain dots or collide with those used here.
    aliases = {name: f"c{index}" for index, name in enumerate(df.columns)}
    keys, renamed = [aliases[key] for key in keys], df.toDF(*aliases.values())

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(aliases[version]) if version else batch
            indexed = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            last_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("place", "max")]
            )["place_max"]
            yield (
                batch
                if len(last_indices) == len(batch)
                else batch.take(last_indices.combine_chunks())
            )

    return renamed.mapInArrow(deduplicate, renamed.schema).toDF(*aliases)
