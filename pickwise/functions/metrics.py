"""Loss and accuracy metrics for predicted win probabilities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
)

# Cap the loss, which would otherwise be infinite when the winner is assigned zero probability.
MAX_LOSS = 100.0


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def cross_entropy(win_probability: Column, radiant_win: Column) -> Column:
    """Compute per-row log loss: the negative log of the probability assigned to the winning side."""
    winner_probability = when(radiant_win, win_probability).when(
        ~radiant_win, 1 - win_probability
    )
    return when(
        winner_probability.isNotNull(), least(-log(winner_probability), lit(MAX_LOSS))
    )


def confusion_counts(win_probability: Column, radiant_win: Column) -> list[Column]:
    """Return the true_radiant, false_radiant, true_dire and false_dire aggregates. Exactly 0.5 predicts dire."""
    radiant_predicted = win_probability > 0.5
    return [
        count_if(radiant_predicted & radiant_win).alias("true_radiant"),
        count_if(radiant_predicted & ~radiant_win).alias("false_radiant"),
        count_if(~radiant_predicted & ~radiant_win).alias("true_dire"),
        count_if(~radiant_predicted & radiant_win).alias("false_dire"),
    ]


def accuracy() -> Column:
    """Compute the fraction of correct predictions from the ``confusion_counts`` columns."""
    num_correct = col("true_radiant") + col("true_dire")
    return try_divide(
        num_correct, num_correct + col("false_radiant") + col("false_dire")
    ).alias("accuracy")


def macro_accuracy() -> Column:
    """Compute mean recall over the observed classes from the ``confusion_counts`` columns."""
    radiant_recall = try_divide(
        col("true_radiant"), col("true_radiant") + col("false_dire")
    )
    dire_recall = try_divide(col("true_dire"), col("true_dire") + col("false_radiant"))
    return coalesce(
        (radiant_recall + dire_recall) / 2, radiant_recall, dire_recall
    ).alias("macro_accuracy")


def bin_index(
    value: Column, low: Column | float, high: Column | float, bins: int
) -> Column:
    """Return the zero-based equal-width bin, or null for NaN and out-of-range values. The last bin includes ``high``."""
    index = floor(try_divide(bins * (value - low), lit(high - low)))
    return when(value.between(low, high), least(index, lit(bins - 1)).cast("int"))
