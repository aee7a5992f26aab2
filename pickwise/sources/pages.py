"""A Spark data source over any collection of match pages, such as the batch files of a store.

The caller supplies a ``PageProvider``. Pages are listed once per read or trigger and fetched by the tasks.

- Batch reads push down comparisons on the id bounds, so pruned pages are never fetched.
- Streaming reads emit every new or replaced page, including empty ones. Spark's built-in file source detects neither
  replaced nor empty files. An offset is a listing number; the file names that each listing added are logged alongside
  the checkpoint, so a restart resumes from its offset. Payloads are not copied.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, datasource

from pickwise.sources.folders import Folder

# The id bounds of a page that may contain any match.
FULL_ID_RANGE = (-(2**63), 2**63 - 1)

LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "length": pa.int64(),
        "written_at": pa.timestamp("us"),
        "min_match_id": pa.int64(),
        "max_match_id": pa.int64(),
    }
)
VERSION = LISTING_SCHEMA.names[:3]
BOUNDS = LISTING_SCHEMA.names[3:]
_SCHEMA = (
    "file_name string, length bigint, written_at timestamp_ntz, min_match_id bigint, max_match_id bigint, "
    "listing_no bigint, payload binary"
)
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
}

# The maximum bytes fetched per task, and the overhead of one page request expressed in bytes.
_TASK_BYTES = 128 * 2**20
_REQUEST_BYTES = 64 * 2**10


class PageProvider(Protocol):
    """Lists and fetches pages. The provider is pickled and sent to the tasks."""

    def listing(self) -> pa.Table:
        """Return one ``LISTING_SCHEMA`` row per page. A change in length or timestamp marks a page as replaced."""

    def fetch(self, name: str) -> bytes | None:
        """Return a page's content, or None if it no longer exists."""


def read_pages(spark: SparkSession, provider: PageProvider) -> DataFrame:
    """Return one row per page, with its listing columns and its ``payload``.

    Spark caches the pages selected by a pushed-down filter, so create a new DataFrame for each set of bounds.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return _decode_payload(
        spark.read.format(_register_data_source(spark, provider)).load()
    ).drop("listing_no")


def watch_pages(spark: SparkSession, provider: PageProvider, log_dir: str) -> DataFrame:
    """Stream one row per page version; later versions have a higher ``listing_no``.

    ``log_dir`` must be exclusive to this stream and retained as long as its checkpoint.
    """
    # Without this, an availableNow run would end after replaying the micro-batch of an interrupted run.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    reader = spark.readStream.format(_register_data_source(spark, provider))
    return _decode_payload(
        reader.option("progress", Folder.at(spark, log_dir).uri).load()
    )


@dataclass
class _PageFetcher:
    pages: PageProvider
    cores: int

    def dealt(self, listing: pa.Table) -> list[datasource.InputPartition]:
        """Split a listing into input partitions of similar cost."""
        cumulative_costs = np.cumsum(listing["length"].to_numpy() + _REQUEST_BYTES)
        partition_ids = (cumulative_costs - 1) // min(
            _TASK_BYTES, cumulative_costs.max(initial=0) // self.cores + 1
        )
        partition_rows = np.split(
            np.arange(len(listing)), np.flatnonzero(np.diff(partition_ids)) + 1
        )
        return [
            datasource.InputPartition(listing.take(row_indices))
            for row_indices in partition_rows
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        for row, name in enumerate(partition.value["file_name"].to_pylist()):
            if (payload := self.pages.fetch(name)) is not None:
                yield from partition.value.slice(row, 1).append_column(
                    "payload", pa.array([payload])
                ).to_batches()


class _TableReader(_PageFetcher, datasource.DataSourceReader):
    wanted = pc.scalar(True)

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        for predicate in filters:
            if (
                type(predicate) in _FILTER_OPERATORS
                and predicate.attribute[0] in BOUNDS
            ):
                self.wanted &= _FILTER_OPERATORS[type(predicate)](
                    pc.field(*predicate.attribute), predicate.value
                )
            else:
                yield predicate

    def partitions(self) -> list[datasource.InputPartition]:
        return self.dealt(_with_listing_no(self.pages.listing().filter(self.wanted), 0))


@dataclass
class _StreamReader(_PageFetcher, datasource.DataSourceStreamReader):
    log: Folder
    known: pa.Table | None = None
    listing_no: int = 0

    def initialOffset(self) -> dict:
        return {"listing_no": 0}

    def latestOffset(self) -> dict:
        if self.known is None:
            self.listing_no = sum(
                entry.extension == "parquet" for entry in self.log.entries()
            )
            self.known = self._logged(0, self.listing_no)
        listing = self.pages.listing()
        if changed := listing.join(
            self.known.select(VERSION), VERSION, join_type="left anti"
        ):
            self.log.write_parquet(
                f"{self.listing_no + 1}.parquet",
                _with_listing_no(changed, self.listing_no + 1),
            )
            self.known, self.listing_no = listing, self.listing_no + 1
        return {"listing_no": self.listing_no}

    def partitions(self, start: dict, end: dict) -> list[datasource.InputPartition]:
        return self.dealt(
            self._logged(start["listing_no"], end["listing_no"]).sort_by("file_name")
        )

    def _logged(self, start_offset: int, end_offset: int) -> pa.Table:
        """Return the latest version of each page logged in the range ``(start_offset, end_offset]``."""
        listings = [
            self.log.read_parquet([f"{offset}.parquet"])
            for offset in range(start_offset + 1, end_offset + 1)
        ]
        versions = pa.concat_tables(
            [_with_listing_no(LISTING_SCHEMA.empty_table(), 0), *listings]
        )
        latest = versions.group_by("file_name").aggregate([("listing_no", "max")])
        return versions.join(
            latest, ["file_name", "listing_no"], latest.column_names, "left semi"
        )


def _register_data_source(spark: SparkSession, provider: PageProvider) -> str:
    """Register a data source for ``provider`` with the session and return its format name."""
    format_name = f"pages_{uuid.uuid4().hex}"
    parallelism = spark.sparkContext.defaultParallelism

    class PageSource(datasource.DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return _SCHEMA

        def reader(self, schema) -> _TableReader:
            return _TableReader(provider, parallelism)

        def streamReader(self, schema) -> _StreamReader:
            return _StreamReader(
                provider, parallelism, Folder(self.options["progress"])
            )

    spark.dataSource.register(PageSource)
    return format_name


def _with_listing_no(listing: pa.Table, listing_no: int) -> pa.Table:
    return listing.select(LISTING_SCHEMA.names).append_column(
        "listing_no", pa.repeat(listing_no, len(listing))
    )


def _decode_payload(pages_df: DataFrame) -> DataFrame:
    return pages_df.withColumn("payload", pages_df["payload"].cast("string"))
