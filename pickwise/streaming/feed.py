"""Streaming jobs over incoming matches, either as feed rows or as schemaless JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, shiftright, struct
from pyspark.sql.streaming import StreamingQuery

from pickwise.functions import filters
from pickwise.functions.times import epoch_seconds_to_date, epoch_micros
from pickwise.operators.heroes import team_results
from pickwise.operators.matches import current_matches, valid_drafts
from pickwise.operators.records import parse_lines
from pickwise.schemas import TABLES
from pickwise.sources.folders import Folder
from pickwise.sources.parts import PartedTable, latest_by_key
from pickwise.streaming.chunks import start_table_sink
from pickwise.streaming.state import deduplicate_stream, to_changelog

# How long ingest keeps a match version in its deduplication state.
STATE_TTL = "30 days"

# Matches in a block of 2 ** BLOCK_BITS consecutive ids share one state entry for the hero counts. Each entry that a
# micro-batch touches needs a Python call, which costs as much as dozens of rows, and the ids in a feed are sparse.
BLOCK_BITS = 18

# The block size of streams that were started before the size was persisted.
_LEGACY_BLOCK_BITS = 14
_LAYOUT_FILE = "state_layout.json"

_COUNTED_FIELDS = ("radiant_team", "dire_team", "radiant_win", "start_time")
_LATEST_RECORD_COLUMNS = ("file_name", "line_no", "key_names", "record_json")


def match_table(spark: SparkSession, output: str) -> PartedTable:
    """Return the table that ``ingest`` maintains."""
    return PartedTable(
        spark, f"{output}/matches", TABLES["match_feed"], "match_id", current_matches
    )


def ingest(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    memory: str | None = STATE_TTL,
) -> StreamingQuery:
    """Upsert the latest version of each match into a table, with all feed columns including any added later.

    Each micro-batch appends its new versions without reading the table. The state holds each version's id and fetch
    time for the TTL ``memory``. A duplicate that arrives after that stores one extra row but doesn't change results.
    """
    deduplicated_df = deduplicate_stream(feed, ["match_id", "fetched_at"], memory)
    return start_table_sink(
        deduplicated_df, match_table(feed.sparkSession, output), output, interval
    )


def record_table(spark: SparkSession, output: str) -> PartedTable:
    """Return the table that ``ingest_records`` maintains."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_record = max_by(
            struct(*_LATEST_RECORD_COLUMNS), struct("file_name", "line_no")
        ).alias("last")
        per_match_df = df.groupBy("match_id").agg(
            F.sum("versions").alias("versions"), latest_record
        )
        return per_match_df.select("match_id", "versions", "last.*")

    schema = "match_id bigint, versions bigint, file_name string, line_no bigint, key_names array<string>"
    return PartedTable(
        spark,
        f"{output}/records",
        f"{schema}, record_json string",
        "match_id",
        get_latest_records,
    )


def ingest_records(
    lines_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table with the latest raw JSON record of each match and its number of ``versions``.

    A version is one line of a file; later files and lines are newer. Records are stored as text, so new keys need no
    schema change. Lines that aren't records are skipped. The state holds the file name and line number of every version
    indefinitely, so the count stays correct however late a duplicate arrives.
    """
    parsed_df = parse_lines(lines_df, fields=(), key_names=True).where(
        col("match_id").isNotNull()
    )
    version_count = lit(1).cast("bigint").alias("versions")
    records_df = parsed_df.withColumn("record_json", col("line_text")).select(
        "match_id", version_count, *_LATEST_RECORD_COLUMNS
    )
    deduplicated_df = deduplicate_stream(
        records_df, ["match_id", "file_name", "line_no"]
    )
    return start_table_sink(
        deduplicated_df, record_table(lines_df.sparkSession, output), output, interval
    )


def hero_day_table(spark: SparkSession, output: str) -> PartedTable:
    """Return the table that ``count_hero_days`` maintains."""
    schema = "match_day date, hero_id bigint, picks bigint, wins bigint"
    get_latest_counts = latest_by_key("match_day", "hero_id", exists=col("picks") > 0)
    return PartedTable(
        spark, f"{output}/hero_days", schema, "match_day", get_latest_counts
    )


def count_hero_days(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    block_bits: int = BLOCK_BITS,
) -> StreamingQuery:
    """Maintain pick and win counts per hero and day. An updated match retracts the counts of its previous version.

    Only the counts that a micro-batch touches are written. The state holds the counts plus about 150 bytes per match,
    since any match may be updated. A restarted stream keeps its original ``block_bits``.
    """
    block_bits = _resolve_block_bits(Folder.at(feed.sparkSession, output), block_bits)
    matches_df = feed.select("match_id", "fetched_at", *_COUNTED_FIELDS)
    block_id = shiftright("match_id", block_bits)
    changelog_df = to_changelog(
        matches_df, "match_id", epoch_micros(col("fetched_at")), block_id
    )
    teams_df = team_results(
        valid_drafts(
            changelog_df.where(filters.has_outcome() & col("start_time").isNotNull())
        )
    )
    hero_id = explode(col("heroes").cast("array<bigint>")).alias("hero_id")
    counts_df = (
        teams_df.select(
            epoch_seconds_to_date(col("start_time")).alias("match_day"),
            hero_id,
            "sign",
            "won",
        )
        .groupBy("match_day", "hero_id")
        .agg(
            F.sum("sign").alias("picks"),
            F.sum(col("sign") * col("won").cast("int")).alias("wins"),
        )
    )
    return start_table_sink(
        counts_df, hero_day_table(feed.sparkSession, output), output, interval, "update"
    )


def _resolve_block_bits(output: Folder, requested_bits: int) -> int:
    """Return an existing stream's block size, or persist and return ``requested_bits`` for a new stream.

    With a different block size, a stream wouldn't find the matches in its state and would double-count their updates.
    """
    if layout := output.read_json(_LAYOUT_FILE):
        return layout["block_bits"]
    if (output / "progress").exists():
        return _LEGACY_BLOCK_BITS
    output.write_json(_LAYOUT_FILE, {"block_bits": requested_bits})
    return requested_bits
