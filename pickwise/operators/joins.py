"""Join helpers that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pickwise.functions.times import SECONDS_PER_DAY, midnight_epoch_seconds
from pickwise.session import cached, materialize

# Row count and size limits for broadcast joins.
MAX_BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 64 * 2**20

# Maximum number of keys pushed down to a scan as an IN filter.
MAX_PUSHDOWN_KEYS = 500

# Keys with more than HOT_ROWS rows are salted across up to SALTS tasks. Only the HOT_KEYS most frequent are salted;
# any key beyond those accounts for less than 1 / HOT_KEYS of the rows and is joined normally.
HOT_ROWS = 20_000
HOT_KEYS = 2048
SALTS = 2048

# Timestamps are bucketed into 32-day periods from 1970 to about 2150; values outside clamp to the first or last period.
_PERIOD_SECONDS = 32 * SECONDS_PER_DAY
_LAST_PERIOD = 2047


def try_broadcast(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Eagerly collect a narrow ``df`` and return it with a broadcast hint, or None if over the row or size limit."""
    collected = df.limit(max_rows + 1).toArrow()
    if collected.num_rows > max_rows or collected.nbytes > BROADCAST_BYTES:
        return None
    return broadcast(df.sparkSession.createDataFrame(collected, df.schema))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in ``keys_df``, choosing a strategy by key count.

    Small key sets are pushed down as an IN filter so Parquet statistics and Bloom filters can skip data. Larger sets
    use a min/max range filter and a broadcast semi join, or a shuffle join if they are too large to broadcast.
    """
    distinct_keys_df = keys_df.select(key).dropna().distinct()
    collected = distinct_keys_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(collected) <= min(MAX_PUSHDOWN_KEYS, MAX_BROADCAST_ROWS):
        return df.where(col(key).isin(collected[key].to_pylist()))
    if len(collected) <= MAX_BROADCAST_ROWS and collected.nbytes <= BROADCAST_BYTES:
        bounds = pc.min_max(collected[key]).as_py().values()
        distinct_keys_df = broadcast(
            df.sparkSession.createDataFrame(collected, distinct_keys_df.schema)
        )
    else:
        bounds = keys_df.agg(F.min(key), F.max(key)).first()
    return df.where(col(key).between(*bounds)).join(distinct_keys_df, key, "left_semi")


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow ``summary_df`` with one row per key; null keys never match.

    The summary is computed once. It is broadcast if it fits within ``broadcast_rows`` and the size limit; otherwise it
    is materialized and joined with ``join_skewed``.
    """
    with cached(summary_df):
        if broadcast_df := try_broadcast(summary_df, broadcast_rows):
            return df.join(broadcast_df, list(keys), how)
        materialized_df = materialize(summary_df, "summary")
    return join_skewed(df, materialized_df, keys, how)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an 'inner' or 'left' join to a ``lookup_df`` of any size with one row per key, salting hot keys.

    A first pass over the join keys finds the hot keys. Their rows are spread across tasks, and only their lookup rows
    are replicated. The salt is a hash of the row and its source partition id, so it spreads even exact duplicates and,
    unlike a random salt, is deterministic across task retries.

    To skip the first pass, provide ``sizes`` with the ``keys`` columns and a precomputed row ``count`` per key.
    """
    key_hash = xxhash64(*keys)
    sizes = (
        df.groupBy(key_hash).count()
        if sizes is None
        else sizes.select(key_hash, "count")
    )
    hot_key_counts = (
        sizes.where(col("count") > HOT_ROWS).orderBy(desc("count")).head(HOT_KEYS)
    )
    if not hot_key_counts:
        return df.join(lookup_df, list(keys), how)
    hot_hashes = [key for key, _ in hot_key_counts]
    num_salts = min(SALTS, math.ceil(hot_key_counts[0]["count"] / HOT_ROWS))
    # Cast the lookup keys first, because equal values of different types hash differently.
    lookup_key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    salt = when(
        key_hash.isin(hot_hashes), pmod(F.hash(spark_partition_id(), "*"), num_salts)
    ).otherwise(0)
    salts = sequence(
        lit(0), when(lookup_key_hash.isin(hot_hashes), num_salts - 1).otherwise(0)
    )
    salted_df = df.withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn("_salt", explode(salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_patch(matches: DataFrame, patches: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``patch_name``, with one row per patch covering the match's start time; both midnight bounds are inclusive.

    Each patch is exploded into the periods it overlaps, turning the range join into a hash join. Spark broadcasts the
    patch table if it is below the broadcast threshold, and otherwise splits large periods with its skew join handling.
    """
    patch_start = col("_first")
    patch_end = col("_last")
    start_time = col("start_time")
    patch_periods_df = (
        patches.select(
            "patch_name",
            coalesce(midnight_epoch_seconds(col("start_date")), lit(-(2**63))).alias(
                "_first"
            ),
            coalesce(midnight_epoch_seconds(col("end_date")), lit(2**63 - 1)).alias(
                "_last"
            ),
        )
        .where(patch_start <= patch_end)
        .withColumn(
            "_period", explode(sequence(_period(patch_start), _period(patch_end)))
        )
    )
    join_condition = (_period(start_time) == col("_period")) & start_time.between(
        patch_start, patch_end
    )
    return matches.join(patch_periods_df, join_condition, how).drop(
        "_period", "_first", "_last"
    )


def _period(seconds: Column) -> Column:
    return least(greatest(floor(seconds / _PERIOD_SECONDS), lit(0)), lit(_LAST_PERIOD))
