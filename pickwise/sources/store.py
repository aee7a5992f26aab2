"""The match store: a folder of batch files, ``<highest id>.json``, and a state file with the collected id range."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, coalesce, col, lit

from pickwise.functions.times import to_utc_timestamp_ntz
from pickwise.operators import records
from pickwise.operators.matches import filter_by_id_range
from pickwise.schemas import TABLES
from pickwise.session import (
    configured,
    repartition_by_row_count,
    create_local_df,
    materialize,
    ensure_min_partitions,
)
from pickwise.sources.folders import Folder
from pickwise.sources.pages import (
    FULL_ID_RANGE,
    BOUNDS,
    LISTING_SCHEMA,
    VERSION,
    read_pages,
    watch_pages,
)
from pickwise.sources.tables import is_table, read_with_schema, watch_table

STATE_FILE = "cache.json"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The number of full batch files that add up to roughly one input split.
_FILES_PER_TASK = 500

# Send only a few whole files per Arrow batch. A Python worker retains the memory of its largest batch, even when idle.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}


class Boundaries(NamedTuple):
    """The minimum and maximum match id collected; None where unknown."""

    earliest: int | None = None
    latest: int | None = None

    @classmethod
    def parse(cls, state: str | bytes | None) -> Boundaries:
        """Parse a state file. A missing or corrupt file, or a value that is 0 or not an int64, means unknown."""
        try:
            # int() rejects NaN and Infinity, which Python would otherwise accept as JSON.
            document = json.loads(state or "", parse_constant=int)
        except (ValueError, RecursionError):
            return cls()
        if not isinstance(document, dict):
            return cls()
        values = (document.get(key) for key in cls._fields)
        return cls(
            *(
                (
                    value
                    if type(value) is int and value and -(2**63) <= value < 2**63
                    else None
                )
                for value in values
            )
        )

    def widened(self, other: Boundaries) -> Boundaries:
        return Boundaries(
            min(
                (
                    value
                    for value in (self.earliest, other.earliest)
                    if value is not None
                ),
                default=None,
            ),
            max(
                (value for value in (self.latest, other.latest) if value is not None),
                default=None,
            ),
        )


def read_saved_boundaries(files_df: DataFrame) -> Boundaries:
    """Return the boundaries recorded by the state file in ``files_df``."""
    state_row = files_df.where(col("file_name") == STATE_FILE).select("payload").first()
    return Boundaries.parse(state_row and state_row["payload"])


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per file (file_name, payload, written_at).

    ``source`` is a folder, a folder followed by a glob pattern such as ``matches/85*.json``, or a ``.parquet`` table
    into which a store was packed. Use the packed form for stores with too many files to list.
    """
    if is_table(source):
        return ensure_min_partitions(read_with_schema(spark, source, "stored_files"))
    folder, _, pattern = str(source).rpartition("/")
    if not pattern.endswith(".json") and not any(
        wildcard in pattern for wildcard in "*?["
    ):
        folder, pattern = source, "*"
    store = MatchStore(spark, folder or ".")
    if not store.folder.exists():
        raise FileNotFoundError(
            f"there is no folder {store.folder.uri}; only file names may hold a pattern"
        )
    return store.files(pattern)


def watch_files(
    spark: SparkSession, source: str, output: str, files_per_chunk: int | None = None
) -> DataFrame:
    """Stream the batch files that land in a store folder, or the rows that land in a packed ``.parquet`` table.

    ``output`` is the consuming job's output folder. ``files_per_chunk`` limits the Parquet files per micro-batch for a
    packed store; for a folder, each micro-batch contains everything that one listing found.
    """
    if is_table(source):
        return watch_table(spark, source, "stored_files", files_per_chunk)
    return MatchStore(spark, source).watch(output)


@dataclass(frozen=True)
class StorePages:
    """A ``PageProvider`` for a store's batch files. Id bounds are known if ``index`` has a file's current version."""

    folder: Folder
    index: Folder | None = None

    def listing(self) -> pa.Table:
        files = [entry for entry in self.folder.entries() if entry.is_file]
        metadata = [
            [getattr(file, attr) for file in files]
            for attr in ("base_name", "size", "mtime")
        ]
        listing = pa.table(
            metadata, schema=pa.schema(map(LISTING_SCHEMA.field, VERSION))
        )
        listing = listing.filter(
            pc.match_substring_regex(listing["file_name"], records.BATCH_FILE_PATTERN)
        )
        is_indexed = self.index and any(
            entry.extension == "parquet" for entry in self.index.entries()
        )
        listing = listing.join(
            (
                self.index.read_parquet().cast(LISTING_SCHEMA)
                if is_indexed
                else LISTING_SCHEMA.empty_table()
            ),
            VERSION,
        )
        bounds = [
            listing[name].fill_null(default_bound)
            for name, default_bound in zip(BOUNDS, FULL_ID_RANGE)
        ]
        return pa.table(
            [*listing.select(VERSION).columns, *bounds], schema=LISTING_SCHEMA
        )

    def fetch(self, name: str) -> bytes | None:
        return self.folder.read(name)


class MatchStore:
    """Reads and writes a store folder. Only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder.at(spark, path)

    def boundaries(self) -> Boundaries:
        return Boundaries.parse(self.folder.read(STATE_FILE))

    def widen(self, id_range: Boundaries) -> Boundaries:
        """Merge ``id_range`` into the saved range, which never shrinks. Skip the write if it is already covered."""
        saved = self.boundaries()
        merged = saved.widened(id_range)
        if merged != saved:
            self.folder.write_json(STATE_FILE, merged._asdict())
        return merged

    def files(self, pattern: str = "[0-9]*.json") -> DataFrame:
        """Read the files matching ``pattern``. Files pruned by a filter on file_name or written_at aren't opened."""
        self.folder.create()
        non_empty_df = self.spark.read.load(
            self.folder.uri, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=pattern
        ).select(
            col("_metadata.file_name").alias("file_name"),
            col("content").cast("string").alias("payload"),
            to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
                "written_at"
            ),
        )
        # Spark skips zero-byte files, but an empty batch file is a data quality issue worth reporting.
        empty_files = (
            {"file_name": entry.base_name, "payload": "", "written_at": entry.mtime}
            for entry in self.folder.entries()
            if entry.size == 0
            and entry.base_name[0] not in "._"
            and fnmatchcase(entry.base_name, pattern)
        )
        return non_empty_df.union(
            create_local_df(self.spark, empty_files, TABLES["stored_files"])
        )

    def watch(self, output: str) -> DataFrame:
        """Stream the existing batch files, and those that any process adds or replaces later.

        The folder is listed on each trigger and never modified. Seen file names are logged under ``output``, the
        consuming job's output folder.
        """
        return watch_pages(self.spark, StorePages(self.folder), f"{output}/listings")

    def update_index(self, index: str) -> None:
        """Append the id bounds of new and replaced batch files to the Parquet table ``index``, reading only those."""
        unindexed_df = self._pages(index).where(
            (col(BOUNDS[0]) == FULL_ID_RANGE[0]) & (col(BOUNDS[1]) == FULL_ID_RANGE[1])
        )
        # A file without records gets an empty range. One that spans all ids stays unindexed, which is equivalent.
        min_id = coalesce(array_min("match_ids"), lit(FULL_ID_RANGE[1]))
        max_id = coalesce(array_max("match_ids"), lit(FULL_ID_RANGE[0]))
        bounded_df = records.extract_file_ids(unindexed_df).where(
            (min_id != FULL_ID_RANGE[0]) | (max_id != FULL_ID_RANGE[1])
        )
        entries_df = bounded_df.select(*VERSION, min_id, max_id).toDF(
            *LISTING_SCHEMA.names
        )
        entries_df.hint("rebalance").write.mode("append").parquet(str(index))

    def records_between(
        self, index: str, above: int | None = None, below: int | None = None
    ) -> DataFrame:
        """Return the complete records with ids strictly between the bounds, using ``index`` to prune files.

        Pruning doesn't rely on file names, and a stale or missing index only makes the read slower.
        """
        pages_df = self._pages(index)
        pages_df = (
            pages_df if above is None else pages_df.where(col("max_match_id") > above)
        )
        pages_df = (
            pages_df if below is None else pages_df.where(col("min_match_id") < below)
        )
        return filter_by_id_range(
            records.whole_records(
                pages_df.select("file_name", "payload", "written_at")
            ),
            above,
            below,
        )

    def write(self, files_df: DataFrame) -> DataFrame:
        """Write each row's ``payload`` to its ``file_name``, overwriting any existing file; return the other columns.

        Tasks write each of their files atomically, so retried or duplicate tasks are idempotent.
        """
        folder = self.folder
        folder.create()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, payload in zip(
                    batch["file_name"].to_pylist(), batch["payload"]
                ):
                    folder.write(name, payload.as_buffer())
                yield batch.drop_columns("payload")

        with configured(self.spark, _SMALL_ARROW_BATCH_CONF):
            return materialize(
                files_df.mapInArrow(write_files, files_df.drop("payload").schema),
                "written-files",
            )

    def fetch(self, names: DataFrame) -> DataFrame:
        """Add the ``payload`` of each row's ``file_name`` (null for a missing file) without listing the folder."""
        folder = self.folder

        def read_named_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, name in enumerate(batch["file_name"].to_pylist()):
                    yield batch.slice(row, 1).append_column(
                        "payload", pa.array([folder.read(name)], pa.binary())
                    )

        repartitioned_df = repartition_by_row_count(names, _FILES_PER_TASK)
        schema = names.withColumn("payload", lit(None).cast("binary")).schema
        return repartitioned_df.mapInArrow(read_named_files, schema).withColumn(
            "payload", col("payload").cast("string")
        )

    def _pages(self, index: str) -> DataFrame:
        return read_pages(
            self.spark, StorePages(self.folder, Folder.at(self.spark, index))
        )
