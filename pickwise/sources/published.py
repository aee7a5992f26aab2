"""Append-only versioned datasets, with each version referenced as ``<catalog>/<name>:v<number>``.

All versions share one Parquet table, to which each adds its own partition. A version's manifest lists its partitions
and is written last, so versions are published atomically and are immutable.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pickwise.sources.folders import Folder

_REFERENCE_PATTERN = re.compile(r"(?:(.+)/)?([\w-]+):v([0-9]+)")
_SCHEMA = (
    "match_id bigint, avg_rank_tier int, source_file string, added_in string, line_text string, "
    "part string, split string"
)


def is_reference(dataset: str) -> bool:
    return bool(_REFERENCE_PATTERN.fullmatch(str(dataset)))


def read_version(spark: SparkSession, reference: str) -> DataFrame:
    """Read a dataset version: match_id, avg_rank_tier, source_file, added_in, split and line_text (the full record)."""
    catalog, name, version = _REFERENCE_PATTERN.fullmatch(str(reference)).groups()
    return PublishedDataset(spark, catalog or ".", name).read(int(version))


class PublishedDataset:
    """The versions of one dataset in a ``catalog`` folder. Only one job may publish at a time."""

    def __init__(self, spark: SparkSession, catalog: str, name: str):
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a dataset's name may hold letters, digits, _ and -, got {name!r}"
            )
        self.spark = spark
        self.name = name
        self.folder = Folder.at(spark, catalog) / name
        self.records = self.folder / "records"

    def manifests(self) -> list[dict]:
        """Return each version's manifest (its lineage and partitions), starting with version 0."""
        num_versions = sum(
            bool(re.fullmatch(r"v[0-9]+\.json", entry.base_name))
            for entry in self.folder.entries()
        )
        return [
            self.folder.read_json(f"v{version}.json") for version in range(num_versions)
        ]

    def record(self, version: int, manifest: dict) -> None:
        self.folder.write_json(f"v{version}.json", manifest)

    def read(self, version: int) -> DataFrame:
        if (manifest := self.folder.read_json(f"v{version}.json")) is None:
            raise FileNotFoundError(f"{self.folder.uri} has no version {version}")
        records_df = self.spark.read.schema(_SCHEMA).parquet(self.records.uri)
        return records_df.where(col("part").isin(manifest["parts"])).drop("part")

    @contextmanager
    def bucketed(self, num_buckets: int) -> Iterator[str]:
        """Register a table over all partitions, bucketed by match_id into ``num_buckets``, and yield its name.

        Spark only gets bucketing metadata from a catalog. The table is external and dropped on exit, so any catalog
        works, including the in-memory one, and dropping it deletes no files.
        """
        table_name = f"pickwise_{uuid.uuid4().hex}"
        location = self.records.uri.replace("\\", "\\\\").replace("'", "\\'")
        self.records.create()
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_SCHEMA}) USING parquet PARTITIONED BY (part, split) "
            f"CLUSTERED BY (match_id) SORTED BY (match_id) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
        )
        try:
            self.spark.catalog.recoverPartitions(table_name)
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
