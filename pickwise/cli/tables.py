"""CLI jobs that maintain date-partitioned match tables, versioned datasets and the match occurrence index."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pickwise.cli.options import CommandAdder, Options, read_feed
from pickwise.functions import filters
from pickwise.plans import match_table, sightings
from pickwise.plans.day_table import DayPartitionedTable
from pickwise.plans.publish import publish
from pickwise.sources.store import read_files
from pickwise.sources.tables import read_with_schema
from pickwise.streaming import feed, requests, runs, store

_MULTIPART_TABLES = {
    "merged": match_table.open_table,
    "sightings": lambda spark, path: sightings.SightingIndex(spark, path).table,
    "matches": feed.match_table,
    "records": feed.record_table,
    "hero-days": feed.hero_day_table,
    "mirror": store.mirror_table,
    "epochs": runs.epoch_table,
    "verdicts": runs.verdict_table,
    "answers": requests.answer_table,
    "rejects": requests.reject_table,
}
_SIGHTING_READERS = {
    "feed": lambda spark, path: sightings.get_feed_sightings(
        read_with_schema(spark, path, "match_feed")
    ),
    "store": lambda spark, path: sightings.get_store_sightings(read_files(spark, path)),
    "predictions": lambda spark, path: sightings.get_prediction_sightings(
        read_with_schema(spark, path, "prediction_log")
    ),
}


def add_commands(add_command: CommandAdder) -> None:
    publish_parser = add_command("publish", _publish, "input", "catalog")
    load_parser = add_command("load-days", _load, "feed", "table")
    publish_parser.add_argument(
        "name", help="the dataset; its versions are CATALOG/NAME:vN"
    )
    publish_parser.add_argument(
        "--buckets",
        type=int,
        help="of a new dataset; by default the shuffle partitions",
    )
    load_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="the cutoff of the last load that finished",
    )
    for sub in (publish_parser, load_parser):
        sub.add_argument(
            "--cutoff",
            type=datetime.fromisoformat,
            help="take what came before this time, in UTC",
        )

    read_parser = add_command(
        "read-patch", _read_patch, "table", "patches", returns_df=True
    )
    read_parser.add_argument("patch_name")
    for sub in (publish_parser, read_parser):
        sub.add_argument("--minimum-rank", type=int)
    publish_parser.set_defaults(minimum_rank=filters.COMPACTION_MIN_RANK)
    read_parser.set_defaults(minimum_rank=filters.TRAINING_MIN_RANK)

    sub = add_command("add-sightings", _add_sightings, "table")
    sub.add_argument("source", choices=_SIGHTING_READERS)
    sub.add_argument(
        "path",
        help="feed rows, batch files or logged predictions that haven't been added yet",
    )
    id_group = add_command(
        "trace", _trace, "table", returns_df=True
    ).add_mutually_exclusive_group(required=True)
    id_group.add_argument("--match-id", type=int)
    id_group.add_argument("--ids", help="Parquet table with a match_id column")

    add_command("compact-table", _compact_table, "output").add_argument(
        "kind", choices=_MULTIPART_TABLES
    )


def _publish(spark: SparkSession, options: Options) -> dict:
    """Publish the next version of a dataset, adding the stored matches it doesn't contain yet."""
    location_args = options.input, options.catalog, options.name
    return publish(
        spark,
        *location_args,
        options.cutoff,
        options.minimum_rank,
        buckets=options.buckets,
    )


def _load(spark: SparkSession, options: Options) -> dict:
    """Incrementally load a table partitioned by match date, overwriting only the changed partitions."""
    replaced_days = DayPartitionedTable(spark, options.table).load(
        read_feed(spark, options), options.cutoff, options.since
    )
    return {"replaced": [day and day.isoformat() for day in replaced_days]}


def _read_patch(spark: SparkSession, options: Options) -> DataFrame:
    """Read one patch's training matches from a table partitioned by match date."""
    patches_df = read_with_schema(spark, options.patches, "game_patches")
    return DayPartitionedTable(spark, options.table).read_patch(
        patches_df, options.patch_name, options.minimum_rank
    )


def _add_sightings(spark: SparkSession, options: Options) -> dict:
    """Add a source's records to the match occurrence index."""
    tag = f"{options.source} {options.path}"
    sightings.SightingIndex(spark, options.table).add(
        _SIGHTING_READERS[options.source](spark, options.path), tag
    )
    return {"last_added": tag}


def _trace(spark: SparkSession, options: Options) -> DataFrame:
    """Show where the given matches occur, reading only the occurrence index."""
    match_ids = spark.read.parquet(options.ids) if options.ids else options.match_id
    return sightings.SightingIndex(spark, options.table).trace(match_ids)


def _compact_table(spark: SparkSession, options: Options) -> dict:
    """Compact a table into one part and list the superseded directories for expiry. Stop the table's writer first."""
    table = _MULTIPART_TABLES[options.kind](spark, options.output)
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.folder.uri}")
    table.compact()
    return {"superseded": table.superseded()}
