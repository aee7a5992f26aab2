"""A table of the latest match versions, partitioned by match day so loads and training touch only the days they need.

A load writes each changed day as a new partition, ``match_day=<day>/_load=<number>``, and the highest load number is
that day's current version. The directory layout is the only table metadata. A superseded partition is retained until
it is expired, so a training run that started before a load can keep reading its snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from pickwise.functions import filters
from pickwise.functions.times import epoch_seconds_to_date, in_period
from pickwise.operators.joins import filter_by_keys, with_patch
from pickwise.operators.matches import current_matches
from pickwise.schemas import TABLES
from pickwise.session import create_local_df, write_partitions
from pickwise.sources.folders import Folder

Day = dt.date | None

_LOAD = "_load"
_KNOWN_COLUMNS = f"{TABLES['match_feed']}, match_day date"
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NULL_DAY_NUMBER = -1

# Dates range from 1970 to the end of 9999, so any list of days, including broadcast ones, has under 3 million entries.
_EPOCH_DATE = dt.date(1970, 1, 1)
_MAX_EPOCH_SECONDS = 253_402_300_799


def match_day() -> Column:
    """Return the UTC date of ``start_time``, or null if it is null or outside the supported date range."""
    return when(
        col("start_time").between(0, _MAX_EPOCH_SECONDS),
        epoch_seconds_to_date(col("start_time")),
    )


class DayPartitionedTable:
    """A day-partitioned match table stored in a folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder.at(spark, path)

    def load(
        self,
        feed: DataFrame,
        cutoff: dt.datetime | None = None,
        since: dt.datetime | None = None,
    ) -> list[Day]:
        """Sync the table to the latest version of each match fetched before ``cutoff`` and return the replaced days.

        Change detection compares only match IDs, fetch times and days. Only changed days are written, with all feed
        columns. Loads are idempotent, and retrying an interrupted load writes the remaining days.

        For an incremental load, pass the cutoff of the last successful load as ``since``. Only matches fetched from
        then on are compared, and older feed data isn't read. This requires atomic partition commits; on storage that
        can't rename a folder, retry an interrupted load without ``since``.
        """
        fetched = feed.where(in_period(col("fetched_at"), since, cutoff))
        latest = current_matches(fetched).withColumn("match_day", match_day())
        loads = self._loads()
        existing = self._scan(loads, latest.schema)
        changed_days = _find_changed_days(
            latest,
            (
                existing
                if since is None
                else filter_by_keys(existing, fetched, "match_id")
            ),
        )
        if not changed_days:
            return changed_days

        changed_days_df = create_local_df(
            self.spark, ({"match_day": day} for day in changed_days), "match_day date"
        )
        output_rows = _filter_by_days(
            latest, changed_days_df.select(_day_number().alias("day_no"))
        )
        if since is not None:
            previous_rows = self._scan(
                {day: loads[day] for day in changed_days if day in loads}, latest.schema
            )
            output_rows = output_rows.unionByName(
                previous_rows.join(
                    fetched.select("match_id").distinct(), "match_id", "left_anti"
                )
            )
        load_id = max((max(load_ids) for load_ids in loads.values()), default=0) + 1
        # Rebalancing coalesces a small day into one file and splits a skewed day across many tasks.
        rebalanced = output_rows.withColumn(_LOAD, lit(load_id)).hint(
            "rebalance", "match_day"
        )
        write_partitions(rebalanced, self.folder.uri, ["match_day", _LOAD], "match_id")
        for partition in (self._location(day, load_id) for day in changed_days):
            if not partition.exists():
                partition.write("_EMPTY", b"")
        return changed_days

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read all matches, or only the given ``days``, with ``match_day`` and the merged schema of their partitions."""
        loads = {
            day: load_ids
            for day, load_ids in self._loads().items()
            if days is None or day in days
        }
        base_schema = StructType.fromDDL(_KNOWN_COLUMNS)
        data_paths = [
            partition.uri
            for partition in self._current(loads)
            if partition.read("_EMPTY") is None
        ]
        merged_schema = (
            self.spark.read.parquet(*data_paths, mergeSchema=True).schema
            if data_paths
            else base_schema
        )
        return self._scan(
            loads,
            StructType(
                [
                    *base_schema,
                    *(
                        field
                        for field in merged_schema
                        if field.name not in base_schema.names
                    ),
                ]
            ),
        )

    def read_patch(
        self,
        patches: DataFrame,
        name: str,
        minimum_rank: int = filters.TRAINING_MIN_RANK,
    ) -> DataFrame:
        """Read a patch's training matches: valid drafts of at least ``minimum_rank``, both midnight bounds inclusive.

        The patch's row in ``patches`` is exploded into days for dynamic partition pruning, so no files from other days
        are opened. An unknown patch yields no rows.
        """
        loads = self._loads()
        patch = patches.where(col("patch_name") == name)
        start = unix_date("start_date")
        end = unix_date("end_date")
        max_stored_day = max(filter(None, loads), default=_EPOCH_DATE)
        first_day = greatest(start, lit(0))
        last_day = least(end, lit((max_stored_day - _EPOCH_DATE).days))
        day_range = when(
            first_day <= last_day, sequence(first_day, last_day)
        ).otherwise(array())
        is_supported_range = (start >= 0) & (end <= (dt.date.max - _EPOCH_DATE).days)
        day_numbers = when(is_supported_range, day_range).otherwise(
            array_append(day_range, _NULL_DAY_NUMBER)
        )
        patch_days = patch.select(explode(day_numbers).alias("day_no"))
        candidates = _filter_by_days(
            self._scan(loads, StructType.fromDDL(_KNOWN_COLUMNS)), patch_days
        )
        return with_patch(
            candidates.where(filters.min_rank(minimum_rank) & filters.valid_draft()),
            patch,
        )

    def superseded(self) -> list[str]:
        """Return the URIs of partitions superseded by later loads, for a retention job to expire."""
        loads = self._loads().items()
        return sorted(
            self._location(day, load_id).uri
            for day, load_ids in loads
            for load_id in load_ids
            if load_id < max(load_ids)
        )

    def _loads(self) -> dict[Day, list[int]]:
        """Map each day to the IDs of the loads that wrote it."""
        partition_values = self.folder.partitions("match_day")
        days = (
            None if value == _NULL_DAY_PARTITION else dt.date.fromisoformat(value)
            for value in partition_values
        )
        loads = {
            day: (
                self.folder / f"match_day={day or _NULL_DAY_PARTITION}"
            ).partition_numbers(_LOAD)
            for day in days
        }
        return {day: load_ids for day, load_ids in loads.items() if load_ids}

    def _location(self, day: Day, load_id: int) -> Folder:
        return self.folder / f"match_day={day or _NULL_DAY_PARTITION}/{_LOAD}={load_id}"

    def _current(self, loads: dict[Day, list[int]]) -> list[Folder]:
        return [self._location(day, max(load_ids)) for day, load_ids in loads.items()]

    def _scan(self, loads: dict[Day, list[int]], schema: StructType) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        return reader.parquet(
            *(partition.uri for partition in self._current(loads))
        ).drop(_LOAD)


def _day_number() -> Column:
    """Return ``match_day`` as a null-safe integer join key, using a sentinel for null."""
    return coalesce(unix_date("match_day"), lit(_NULL_DAY_NUMBER))


def _filter_by_days(df: DataFrame, days: DataFrame) -> DataFrame:
    return df.join(broadcast(days), _day_number() == days["day_no"], "left_semi")


def _find_changed_days(latest: DataFrame, existing: DataFrame) -> list[Day]:
    """Return the days with a match version present in only one input. Versions must be unique within each input."""
    version_key = ["match_id", "fetched_at", "match_day"]
    unmatched = (
        latest.select(version_key)
        .union(existing.select(version_key))
        .groupBy(version_key)
        .count()
        .where(col("count") == 1)
    )
    return (
        unmatched.select("match_day")
        .distinct()
        .toArrow()
        .sort_by("match_day")["match_day"]
        .to_pylist()
    )
