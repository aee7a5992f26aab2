"""Evaluation metrics for rows with a ``win_probability`` and the outcome ``radiant_win``, grouped by any keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    log2,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from pickwise.functions import filters, metrics
from pickwise.operators.joins import join_skewed, join_summary
from pickwise.operators.ordering import preceding_rows_window
from pickwise.session import materialize

BINS = 10

# Number of probability ranges per power of two; each range holds at most about 370,000 distinct floats.
_RANGES_PER_OCTAVE = 32


def _probability() -> Column:
    return col("win_probability").cast("double")


def is_valid_prediction() -> Column:
    """Check that the outcome is known and the probability is in [0, 1]. Never evaluates to null."""
    return filters.has_outcome() & filters.custom_filter(_probability().between(0, 1))


def losses(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the counts of valid ``predictions`` and ``skipped`` rows, and the mean ``cross_entropy``, per group."""
    loss = when(
        is_valid_prediction(), metrics.cross_entropy(_probability(), col("radiant_win"))
    )
    return predictions.groupBy(*keys).agg(
        count_if(is_valid_prediction()).alias("predictions"),
        count_if(~is_valid_prediction()).alias("skipped"),
        avg(loss).alias("cross_entropy"),
    )


def quality(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, loss, confusion counts, accuracies and means per group. Expects valid predictions."""
    radiant_win = col("radiant_win")
    return (
        predictions.groupBy(*keys)
        .agg(
            count("*").alias("predictions"),
            avg(metrics.cross_entropy(_probability(), radiant_win)).alias(
                "cross_entropy"
            ),
            avg(_probability()).alias("mean_probability"),
            avg(radiant_win.cast("double")).alias("radiant_win_rate"),
            *metrics.confusion_counts(_probability(), radiant_win),
        )
        .select("*", metrics.accuracy(), metrics.macro_accuracy())
    )


def histogram(
    predictions: DataFrame,
    keys: Sequence[str],
    bins: int = BINS,
    low: float = 0,
    high: float = 1,
) -> DataFrame:
    """Count ``predictions`` per group in ``bins`` equal-width bins from ``low`` to ``high``, including empty bins."""
    bin_no = col("bin_no")
    return _count_bins(
        predictions, keys, metrics.bin_index(_probability(), low, high, bins), bins
    ).select(
        *keys,
        "bin_no",
        (low + (high - low) * bin_no / bins).alias("lower_edge"),
        (low + (high - low) * (bin_no + 1) / bins).alias("upper_edge"),
        col("count").alias("predictions"),
    )


def auto_range_histogram(
    predictions: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a histogram of finite ``outputs`` over each group's min-max range, using a width of 1 if min == max."""
    value = col("value")
    values = predictions.select(*keys, _probability().alias("value")).where(
        metrics.is_finite(value)
    )
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = values.groupBy(*keys).agg(
        (F.min(value) - margin).alias("range_low"),
        (F.max(value) + margin).alias("range_high"),
    )
    bin_no = metrics.bin_index(value, col("range_low"), col("range_high"), bins)
    counts = _count_bins(
        join_summary(values, ranges, keys),
        [*keys, "range_low", "range_high"],
        bin_no,
        bins,
    )
    return counts.select(
        *keys, "bin_no", "range_low", "range_high", col("count").alias("outputs")
    )


def auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group. Expects valid predictions.

    AUC is the probability that a radiant win scores higher than a dire win, with ties counting as half. Pairs are
    never materialized. Outcomes are counted per distinct probability; concordant pairs are then counted within narrow
    probability ranges, and finally across ranges, so that no task sorts a whole group.
    """
    radiant_win = col("radiant_win")
    value_counts = (
        predictions.groupBy(*keys, _probability().alias("value"))
        .agg(
            count_if(radiant_win).alias("radiant_wins"),
            count_if(~radiant_win).alias("dire_wins"),
        )
        .withColumns(
            {
                "ordered_pairs": 0.5 * col("radiant_wins") * col("dire_wins"),
                "range_no": floor(log2("value") * _RANGES_PER_OCTAVE),
            }
        )
    )
    totals = _merge_auc_partials(
        _merge_auc_partials(value_counts, [*keys, "range_no"], "value"),
        keys,
        "range_no",
    )
    total_pairs = col("radiant_wins").cast("double") * col("dire_wins")
    return totals.select(
        *keys,
        "radiant_wins",
        "dire_wins",
        try_divide("ordered_pairs", total_pairs).alias("auc"),
    )


def get_last_epoch_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the logged predictions from each run's last epoch."""
    last_epochs = prediction_log.groupBy("run_id").agg(
        F.max("epoch_no").alias("epoch_no")
    )
    return join_summary(prediction_log, last_epochs, ["run_id", "epoch_no"])


def compute_calibration(
    predictions: DataFrame, matches: DataFrame, bins: int = BINS
) -> DataFrame:
    """Compare predicted and observed win rates per match rank band and probability bin. Expects valid predictions."""
    bin_no = metrics.bin_index(_probability(), 0, 1, bins).alias("bin_no")
    # Materialize because the skew join reads its input twice, first to detect hot match_id keys.
    binned = materialize(
        predictions.select(
            "match_id", "run_id", bin_no, "win_probability", "radiant_win"
        ),
        "binned",
    )
    return (
        join_skewed(
            binned,
            matches.select("match_id", filters.rank_band()),
            ["match_id"],
            "left",
        )
        .groupBy("rank_band", "bin_no")
        .agg(
            count("*").alias("predictions"),
            count_distinct("run_id").alias("runs"),
            avg(_probability()).alias("mean_probability"),
            avg(col("radiant_win").cast("double")).alias("radiant_win_rate"),
        )
    )


def _count_bins(
    df: DataFrame, keys: Sequence[str], bin_no: Column, bins: int
) -> DataFrame:
    counts = array(*(count_if(col("bin_no") == index) for index in range(bins)))
    grouped = (
        df.select(*keys, bin_no.alias("bin_no"))
        .groupBy(*keys)
        .agg(counts.alias("counts"))
    )
    return grouped.select(*keys, posexplode("counts").alias("bin_no", "count"))


def _merge_auc_partials(
    partials: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge partial AUC counts over disjoint probability ranges. Radiant wins outrank all dire wins in lower ranges.

    A null ``order`` value, the range for probability 0, sorts first.
    """
    cross_range_pairs = col("radiant_wins").cast("double") * zeroifnull(
        F.sum("dire_wins").over(preceding_rows_window(keys, order))
    )
    return (
        partials.withColumn("ordered_pairs", col("ordered_pairs") + cross_range_pairs)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("radiant_wins", "dire_wins", "ordered_pairs")
            )
        )
    )
