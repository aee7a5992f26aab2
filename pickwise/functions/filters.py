"""Match filters.

A filter is a null-safe boolean Column: a predicate on a missing value is false. Filters can therefore be combined
with ``&``, ``|`` and ``~``, and every match satisfies either a filter or its negation, never both::

    matches.where(valid_draft() & (min_rank(60) | custom_filter(F.col("duration") > 3600)) & ~in_patch("patch_d"))
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, try_subtract

from pickwise.functions.teams import is_full_team
from pickwise.functions.times import midnight_epoch_seconds

# Start and end date of each game patch; the latest is open-ended.
PATCHES = {
    "patch_c": (date(2022, 9, 27), date(2022, 11, 29)),
    "patch_d": (date(2022, 11, 29), date(2023, 3, 6)),
    "patch_e": (date(2023, 3, 6), None),
}
TRAINING_PATCH = "patch_d"
NEWEST_PATCH = "patch_e"

# Default minimum average rank tiers for compaction and training.
COMPACTION_MIN_RANK = 60
TRAINING_MIN_RANK = 30


def custom_filter(condition: Column) -> Column:
    """Wrap any boolean Column, including a pandas or Arrow UDF result, as a null-safe filter."""
    return coalesce(condition, lit(False))


def valid_draft() -> Column:
    """Check that both sides picked exactly five heroes."""
    return is_full_team(col("radiant_team")) & is_full_team(col("dire_team"))


def has_outcome() -> Column:
    """Check that the match outcome is not null."""
    return col("radiant_win").isNotNull()


def min_rank(minimum: int) -> Column:
    """Check that the players' average rank tier is at least ``minimum``."""
    rank = col("avg_rank_tier")
    return rank.isNotNull() & (rank >= minimum)


def date_range(start: date | None = None, end: date | None = None) -> Column:
    """Check that the match started between 00:00 UTC on ``start`` and on ``end``, inclusive. None means unbounded."""
    start_time = col("start_time")
    condition = start_time.isNotNull()
    if start is not None:
        condition &= start_time >= midnight_epoch_seconds(lit(start))
    if end is not None:
        condition &= start_time <= midnight_epoch_seconds(lit(end))
    return condition


def in_patch(name: str) -> Column:
    """Check that the match started during the named patch in ``PATCHES``. Adjacent patches overlap by one second."""
    return date_range(*PATCHES[name])


def compaction_filter(minimum_rank: int = COMPACTION_MIN_RANK) -> Column:
    """Select complete drafts at or above ``minimum_rank`` for a compacted dataset."""
    return min_rank(minimum_rank) & valid_draft()


def training_filter(
    minimum_rank: int = TRAINING_MIN_RANK, patch: str = TRAINING_PATCH
) -> Column:
    """Select complete drafts at or above ``minimum_rank`` from one patch, since hero balance changes every patch."""
    return min_rank(minimum_rank) & in_patch(patch) & valid_draft()


def rank_band() -> Column:
    """Round the average rank tier down to a multiple of ten."""
    rank = col("avg_rank_tier")
    return try_subtract(rank, pmod(rank, lit(10))).alias("rank_band")
