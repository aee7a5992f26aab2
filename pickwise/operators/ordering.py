"""Deduplication and ranking within groups of any size.

A plain window sorts a whole group in one task. Here a group is range-partitioned so it can be processed in
parallel, and only one summary row per partition is needed to compute offsets across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from pickwise.operators.joins import join_summary
from pickwise.session import materialize

# Maximum number of rows per group to sort in a single task.
TASK_ROWS = 1_000_000


def latest(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the latest row per key, according to the ``order`` columns.

    Spark plans this as a window group limit on both sides of the shuffle: each task emits only its latest row per key,
    so a hot key shuffles just one row per task. Unused columns are pruned all the way down to the scan.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .where(col("_age") == 1)
        .drop("_age")
    )


def range_partition(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows into range partitions of similar size. Adds ``slice_no`` and ``row_id``, consecutive per partition.

    Range boundaries come from a sample, so the result is materialized to give every later read the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "slice_no": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols), "slices")


def rank_within_groups(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Add ``place`` (the 1-based rank by ``order``) and ``group_size`` within each group of the non-null ``keys``.

    ``order`` must have no ties within a group. If ``max_group_size`` is given and is small enough for one task,
    a plain window is used.
    """
    window = Window.partitionBy(*keys)
    if max_group_size is not None and max_group_size <= TASK_ROWS:
        rank = row_number().over(window.orderBy(*order)).cast("bigint")
        return df.withColumns({"place": rank, "group_size": count("*").over(window)})

    partitioned = range_partition(df, *keys, *order)
    partition_stats = partitioned.groupBy(*keys, "slice_no").agg(
        count("*").alias("size"), F.max("row_id").alias("last_row_id")
    )
    offsets = partition_stats.select(
        *keys,
        "slice_no",
        (F.sum("size").over(window.orderBy("slice_no")) - col("last_row_id")).alias(
            "_shift"
        ),
        F.sum("size").over(window).alias("group_size"),
    )
    rank = (col("row_id") + col("_shift")).alias("place")
    return join_summary(partitioned, offsets, [*keys, "slice_no"]).select(
        *df.columns, rank, "group_size"
    )


def assign_batches(
    df: DataFrame, size: int, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Split each group, in ``order``, into batches of ``size`` rows. Adds ``place`` and a 0-based ``batch_no``."""
    if size < 1:
        raise ValueError(f"a batch needs at least one row, got {size}")
    return (
        rank_within_groups(df, order, keys)
        .withColumn("batch_no", expr(f"(place - 1) div {size:d}"))
        .drop("group_size")
    )


def preceding_rows_window(keys: Sequence[str], order: str) -> WindowSpec:
    """Return a window over the rows with the same ``keys`` that strictly precede the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
