"""Append-only Parquet tables in which each commit adds a partition.

A commit writes only its own rows, as the partition ``_part=N``, and then swaps a small pointer file, so readers never
see a partial commit. Rows from all partitions are merged on read by an ordinary query, such as selecting the latest
row per key; only ``compact`` materializes the result. Data is never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pickwise.operators.joins import filter_by_keys
from pickwise.operators.ordering import latest
from pickwise.session import create_local_df, write_partitions
from pickwise.sources.folders import Folder

POINTER_FILE = "_current.json"
PART_COLUMN = "_part"

Reduction = Callable[[DataFrame], DataFrame]


def latest_by_key(*keys: str, exists: Column | None = None) -> Reduction:
    """Return a reduction that keeps each key's row from its latest partition. Rows failing ``exists`` are tombstones."""
    return lambda df: latest(df, keys, PART_COLUMN).where(
        lit(True) if exists is None else exists
    )


class PartedTable:
    """A single-writer table whose content is ``reduce`` applied to all rows written. Files are sorted by ``key``.

    ``reduce`` must process each key independently and return the same result if some rows were already reduced.
    The schema starts as ``schema`` and evolves as partitions add columns. ``options`` are Parquet writer options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        reduce: Reduction,
        options: Mapping | None = None,
    ):
        self.spark = spark
        self.folder = Folder.at(spark, path)
        self.schema = schema
        self.key = key
        self.reduce = reduce
        self.options = options or {}

    def exists(self) -> bool:
        return bool(self._pointer())

    def ends_with(self, tag: str | int) -> bool:
        """Return whether the last commit has this ``tag``, e.g. when a job stopped before recording its success."""
        return self._pointer().get("tag") == tag

    def history(self) -> DataFrame:
        """Return all rows of the active partitions, each with its ``_part`` number."""
        pointer = self._pointer()
        if not pointer.get("parts"):
            # Unlike a scan of zero files, this is known to be empty, so Spark optimizes away joins with it.
            return create_local_df(
                self.spark, [], f"{self.schema}, {PART_COLUMN} bigint"
            )
        reader = self.spark.read.schema(StructType.fromJson(pointer["schema"])).option(
            "basePath", self.folder.uri
        )
        return reader.parquet(*(self._location(part).uri for part in pointer["parts"]))

    def read(self) -> DataFrame:
        return self.reduce(self.history()).drop(PART_COLUMN)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``. Only those are shuffled, and the scan is pruned if possible."""
        return (
            self.reduce(filter_by_keys(self.history(), keys_df, self.key)).drop(
                PART_COLUMN
            )
            if self.exists()
            else self.read()
        )

    def append(self, df: DataFrame, tag: str | int | None = None) -> None:
        self._commit(df, self._pointer().get("parts", []), tag)

    def compact(self) -> None:
        """Rewrite the table as a single ``_part``, range-partitioned by key, to speed up reads and lookups."""
        self._commit(
            self.read().repartitionByRange(self.key), [], self._pointer().get("tag")
        )

    def superseded(self) -> list[str]:
        """Return the unreferenced partition paths, which a retention job may delete while no commit is in progress."""
        unused_parts = set(self.folder.partition_numbers(PART_COLUMN)) - set(
            self._pointer().get("parts", [])
        )
        return [self._location(part).uri for part in sorted(unused_parts)]

    def _commit(
        self, df: DataFrame, retained_parts: list[int], tag: str | int | None
    ) -> None:
        # Partition numbers are never reused, even those of interrupted commits.
        part = max(self.folder.partition_numbers(PART_COLUMN), default=0) + 1
        part_df = df.withColumn(PART_COLUMN, lit(part).cast("bigint"))
        schema = self.history().unionByName(part_df, allowMissingColumns=True).schema
        write_partitions(
            part_df, self.folder.uri, [PART_COLUMN], self.key, self.options
        )
        parts = (
            [*retained_parts, part] if self._location(part).exists() else retained_parts
        )
        self.folder.write_json(
            POINTER_FILE, {"parts": parts, "tag": tag, "schema": schema.jsonValue()}
        )

    def _pointer(self) -> dict:
        return self.folder.read_json(POINTER_FILE) or {}

    def _location(self, part: int) -> Folder:
        return self.folder / f"{PART_COLUMN}={part}"
