"""Shared streaming helpers for starting queries and writing each micro-batch to a table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pickwise.session import configured
from pickwise.sources.parts import PartedTable

_STREAMING_CONF = {
    # Keep state on executor disks instead of the heap, and checkpoint only what each micro-batch changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits on a watermark, so evicting expired state can wait for the next micro-batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(
    stream_df: DataFrame, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that stops once caught up or, given a trigger ``interval`` such as '1 minute', keeps running."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with configured(stream_df.sparkSession, _STREAMING_CONF):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )


def append_idempotent(table: PartedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it is already committed. A replayed batch is still computed to update the state."""
    if table.ends_with(batch_id):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.append(batch_df, batch_id)


def start_table_sink(
    stream_df: DataFrame,
    table: PartedTable,
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch as one partition of ``table``."""
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: append_idempotent(table, batch_df, batch_id)
    )
    return start(stream_df, writer, output, interval)
