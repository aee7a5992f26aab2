"""Training data volume metrics by split, filter step, server cluster and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    min_by,
    percentile_approx,
    try_divide,
    unix_date,
    when,
)

from pickwise.functions import filters
from pickwise.functions.splits import SplitRatios
from pickwise.functions.times import epoch_seconds_to_date, epoch_seconds
from pickwise.operators.matches import current_matches
from pickwise.operators.records import id_range


def summarize_splits(
    matches: DataFrame, ratios: SplitRatios = SplitRatios()
) -> DataFrame:
    """Return the match count, radiant win rate and match ID range for each split."""
    labelled_count = count("radiant_win")
    radiant_wins = count_if("radiant_win")
    return matches.groupBy(ratios.assign(col("match_id")).alias("split")).agg(
        count("*").alias("matches"),
        labelled_count.alias("labelled"),
        radiant_wins.alias("radiant_wins"),
        try_divide(radiant_wins, labelled_count).alias("radiant_win_rate"),
        *id_range(),
    )


def compute_filter_funnel(feed: DataFrame) -> DataFrame:
    """Count the deduplicated matches remaining after each compaction and training filter, per server cluster."""
    is_valid = col("is_valid")
    is_trainable = is_valid & filters.min_rank(filters.TRAINING_MIN_RANK)
    in_training_set = is_trainable & filters.in_patch(filters.TRAINING_PATCH)
    return (
        current_matches(feed.withColumn("is_valid", filters.valid_draft()))
        .groupBy("cluster_id")
        .agg(
            count("*").alias("matches"),
            count_if(is_valid).alias("valid"),
            count_if(is_valid & col("avg_rank_tier").isNull()).alias("unranked"),
            count_if(is_trainable).alias(f"rank_{filters.TRAINING_MIN_RANK}"),
            count_if(is_valid & filters.min_rank(filters.COMPACTION_MIN_RANK)).alias(
                f"rank_{filters.COMPACTION_MIN_RANK}"
            ),
            count_if(in_training_set).alias("training"),
            count_if(~in_training_set).alias("discarded"),
        )
    )


def compute_daily_volume(matches: DataFrame) -> DataFrame:
    """Return total, high-rank and rolling 7-day match counts and the longest gap between starts, per cluster and day.

    Matches are pre-aggregated per second to handle skew: regardless of a cluster's volume, a window partition holds
    at most one row per second of a day, or one row per calendar day.
    """
    start_time = col("start_time")
    is_high_rank = filters.min_rank(filters.COMPACTION_MIN_RANK)
    per_second_counts = (
        matches.where(col("cluster_id").isNotNull() & start_time.isNotNull())
        .groupBy("cluster_id", "start_time")
        .agg(count("*").alias("matches"), count_if(is_high_rank).alias("high_rank"))
        .withColumn("match_day", epoch_seconds_to_date(start_time))
    )
    intraday_window = Window.partitionBy("cluster_id", "match_day").orderBy(
        "start_time"
    )
    daily_stats = (
        per_second_counts.withColumn(
            "wait", start_time - lag(start_time).over(intraday_window)
        )
        .groupBy("cluster_id", "match_day")
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("high_rank").alias("high_rank"),
            F.max("wait").alias("wait"),
            F.min(start_time).alias("first_start"),
            F.max(start_time).alias("last_start"),
        )
    )
    daily_window = Window.partitionBy("cluster_id").orderBy("day_no")
    overnight_gap = col("first_start") - lag("last_start").over(daily_window)
    same_second_gap = when(col("matches") > 1, 0)
    return daily_stats.withColumn("day_no", unix_date("match_day")).select(
        "cluster_id",
        "match_day",
        "matches",
        "high_rank",
        F.sum("matches").over(daily_window.rangeBetween(-6, 0)).alias("week_matches"),
        greatest("wait", overnight_gap, same_second_gap).alias("longest_wait"),
    )


def estimate_fetch_lags(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Return approximate percentiles of the lag in seconds from match start to first fetch, per cluster.

    The estimates come from mergeable sketches and have a relative rank error of at most ``1 / accuracy``.
    """
    fetch_lags = feed.groupBy("match_id").agg(
        min_by("cluster_id", "fetched_at").alias("cluster_id"),
        (
            epoch_seconds(F.min("fetched_at"))
            - min_by("start_time", "fetched_at").cast("double")
        ).alias("lag"),
    )
    estimates = percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        fetch_lags.where(col("lag").isNotNull())
        .groupBy("cluster_id")
        .agg(
            count("*").alias("matches"),
            *(
                estimates[index].alias(f"lag_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
