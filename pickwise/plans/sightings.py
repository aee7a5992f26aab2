"""An index of match occurrences (sightings) across the feed, the store files and the runs' prediction logs.

Sightings are appended in arbitrary order, so file ID ranges overlap and min/max statistics prune little. Each row
group therefore has a Bloom filter on match_id, which lets lookups skip nearly all row groups without the requested IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pickwise.operators.records import stored_records
from pickwise.session import create_local_df
from pickwise.sources.parts import PartedTable

_KEY_COLUMNS = ["match_id", "source", "place"]
_COUNT_COLUMNS = ["sightings", "radiant_wins", "dire_wins"]
_SCHEMA = "match_id bigint, source string, place string, sightings bigint, radiant_wins bigint, dire_wins bigint"

# Each Bloom filter is sized adaptively to the IDs in its row group. The row limit keeps it under Parquet's 1 MB cap at
# a 1% false positive rate. Parquet writes no Bloom filter for a fully dictionary-encoded column.
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#match_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.enable.dictionary#match_id": "false",
    "parquet.block.row.count.limit": "500000",
}


def get_feed_sightings(feed: DataFrame) -> DataFrame:
    return _to_sightings(feed, "feed", lit("match_feed"))


def get_store_sightings(files: DataFrame) -> DataFrame:
    return _to_sightings(
        stored_records(files, ["radiant_win"]), "store", col("file_name")
    )


def get_prediction_sightings(prediction_log: DataFrame) -> DataFrame:
    return _to_sightings(prediction_log, "predictions", col("run_id").cast("string"))


class SightingIndex:
    """A lookup table of sightings stored in a folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartedTable(
            spark, path, _SCHEMA, "match_id", _aggregate_sightings, BLOOM_FILTER_OPTIONS
        )

    def add(self, sightings: DataFrame, tag: str | None = None) -> None:
        """Append sightings atomically, counting exact duplicates too. Repeating the last ``tag`` is a no-op.

        Sightings are pre-aggregated by match and ``place``, so even a hot key adds only one row per location.
        """
        if tag is None or not self.table.ends_with(tag):
            self.table.append(_aggregate_sightings(sightings), tag)

    def trace(self, match_ids: DataFrame | int) -> DataFrame:
        """Return ``sightings`` and wins by side per match and location, for one ID or a DataFrame's distinct match IDs.

        An ID missing from the index gets one row with source 'none', an empty ``place`` and zero counts.
        """
        if isinstance(match_ids, int):
            match_ids = create_local_df(
                self.table.spark, [{"match_id": match_ids}], "match_id bigint"
            )
        lookup_keys = match_ids.select("match_id").dropna().distinct()
        joined = lookup_keys.join(self.table.lookup(lookup_keys), "match_id", "left")
        return joined.fillna(
            {"source": "none", "place": "", **dict.fromkeys(_COUNT_COLUMNS, 0)}
        )


def _to_sightings(df: DataFrame, source: str, location: Column) -> DataFrame:
    win_flags = (
        col("radiant_win").eqNullSafe(outcome).cast("int") for outcome in (True, False)
    )
    return df.select("match_id", lit(source), location, lit(1), *win_flags).toDF(
        *_KEY_COLUMNS, *_COUNT_COLUMNS
    )


def _aggregate_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
