"""Streaming jobs over a store's files (file_name, payload, written_at), such as those from ``MatchStore.watch``.

A file that is delivered again replaces its previous version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    desc,
    is_variant_null,
    make_valid_utf8,
    map_filter,
    rank,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from pickwise.functions import filters
from pickwise.functions.splits import SplitRatios
from pickwise.functions.times import epoch_micros
from pickwise.operators import records
from pickwise.plans.compact import FILTER_FIELDS
from pickwise.session import create_local_df
from pickwise.sources.folders import Folder
from pickwise.sources.parts import PART_COLUMN, PartedTable
from pickwise.sources.store import STATE_FILE
from pickwise.streaming.chunks import start_table_sink, start
from pickwise.streaming.state import emit_new_rows, to_changelog

_EMPTY_TOTALS = {
    "earliest": None,
    "latest": None,
    "records": 0,
    "readable_files": 0,
    "unreadable_files": 0,
}


def track_totals(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write the store's match id range and totals to a state file in ``output`` after each micro-batch.

    The range never shrinks, while the totals count each file's latest version. The state holds one summary per file.
    """
    folder = Folder.at(files.sparkSession, output)
    ids = col("match_ids")
    sign = col("sign")
    file_stats = {
        "earliest": array_min(ids),
        "latest": array_max(ids),
        "records": array_size(ids),
    }
    summaries = (
        records.extract_file_ids(_with_version(files))
        .withColumns(file_stats)
        .drop("match_ids", "elements")
    )
    totals = to_changelog(summaries, "file_name", col("version"), col("file_name")).agg(
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        zeroifnull(F.sum(sign * col("records"))).alias("records"),
        zeroifnull(F.sum(when(col("readable"), sign))).alias("readable_files"),
        zeroifnull(F.sum(when(~col("readable"), sign))).alias("unreadable_files"),
    )

    def write_state(batch_df: DataFrame, _: int) -> None:
        (row,) = batch_df.collect()
        folder.write_json(STATE_FILE, row.asDict())

    return start(
        files,
        totals.writeStream.outputMode("complete").foreachBatch(write_state),
        output,
        interval,
    )


def read_tracked_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest totals written by ``track_totals`` as a single-row DataFrame."""
    totals = Folder.at(spark, output).read_json(STATE_FILE) or _EMPTY_TOTALS
    return create_local_df(
        spark, [totals], ", ".join(f"{name} bigint" for name in _EMPTY_TOTALS)
    )


def dataset_path(output: str) -> str:
    """Return the path that ``compact_files`` appends to, which training reads like any other dataset."""
    return f"{output}/dataset"


def compact_files(
    files: DataFrame,
    output: str,
    interval: str | None = None,
    minimum_rank: int = filters.COMPACTION_MIN_RANK,
    ratios: SplitRatios = SplitRatios(),
) -> StreamingQuery:
    """Append the full records that pass the compaction filter to the dataset, partitioned by split.

    Spark's file sink commits each micro-batch exactly once. A replaced file adds only the records that are new or have
    any changed value. To detect these, the state holds a digest of every line written.
    """
    filtered = records.whole_records(_with_version(files), FILTER_FIELDS).where(
        filters.compaction_filter(minimum_rank)
    )
    filtered = filtered.select("file_name", "version", "match_id", "record_json")
    added = emit_new_rows(
        filtered.withColumn("digest", _value_digest(col("record_json"))),
        "file_name",
        "version",
        "digest",
    )
    lines = added.select(
        ratios.assign(col("match_id")).alias("split"), col("record_json").alias("value")
    )
    writer = (
        lines.writeStream.format("text")
        .partitionBy("split")
        .option("path", dataset_path(output))
    )
    return start(files, writer, output, interval)


def mirror_table(spark: SparkSession, output: str) -> PartedTable:
    """Return the table maintained by ``mirror_files``."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy("file_name").orderBy(desc("version"), desc(PART_COLUMN))
        )
        return df.withColumn("age", version_rank).where(col("age") == 1).drop("age")

    schema = "file_name string, version bigint, element_no int, match_id bigint, record_json string"
    return PartedTable(
        spark, f"{output}/mirror", schema, "file_name", get_latest_versions
    )


def mirror_files(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the full records, valid or not, in each batch file's latest version. The query is stateless.

    A file without records gets a placeholder row with element_no -1, so an unreadable version still supersedes the
    previous one.
    """
    records_df = records.records_or_placeholder(_with_version(files))
    return start_table_sink(
        records_df, mirror_table(files.sparkSession, output), output, interval
    )


def _with_version(files: DataFrame) -> DataFrame:
    """Derive ``version`` from a watched folder's listing number, or from the write time for a packed store."""
    version = (
        col("listing_no")
        if "listing_no" in files.columns
        else epoch_micros(col("written_at"))
    )
    return files.select(
        "file_name",
        version.alias("version"),
        make_valid_utf8("payload").alias("payload"),
    )


def _value_digest(record: Column) -> Column:
    """Hash a JSON record, ignoring whitespace, escaping and key order, and treating null fields as missing."""
    entries = try_variant_get(try_parse_json(record), "$", "map<string, variant>")
    return xxhash64(
        coalesce(
            to_json(map_filter(entries, lambda _, value: ~is_variant_null(value))),
            record,
        )
    )
