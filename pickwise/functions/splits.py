"""Train, validation and test split assignment."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when

SPLITS = ("train", "val", "test")
BUCKETS = 1000
_TOLERANCE = 1e-9


def match_bucket(match_id: Column) -> Column:
    return pmod(match_id, lit(BUCKETS)).cast("int")


def split_from_file_name(file_name: Column) -> Column:
    """Infer the split from a dataset file's name prefix; return null if no split matches."""
    return coalesce(*(when(file_name.startswith(split), split) for split in SPLITS))


@dataclass(frozen=True)
class SplitRatios:
    """Train/val/test ratios. Assignment depends only on the match id and the ratios, so it is stable across runs."""

    train: float = 0.8
    val: float = 0.1
    test: float = 0.1

    def __post_init__(self) -> None:
        ratios = astuple(self)
        if min(ratios) < 0 or not math.isclose(sum(ratios), 1, abs_tol=_TOLERANCE):
            raise ValueError(
                f"split ratios must be at least 0 and add up to 1, got {ratios}"
            )

    def assign(self, match_id: Column) -> Column:
        """Assign a match to a split. A bucket exactly on a boundary belongs to the earlier split."""
        bucket = match_bucket(match_id)
        max_train_bucket = math.floor(self.train * BUCKETS + _TOLERANCE)
        max_val_bucket = math.floor((self.train + self.val) * BUCKETS + _TOLERANCE)
        return (
            when(bucket <= max_train_bucket, "train")
            .when(bucket <= max_val_bucket, "val")
            .otherwise("test")
        )
