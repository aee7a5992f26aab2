"""CLI jobs for match store ingestion, maintenance and compaction."""

from __future__ import annotations

import argparse
import pkgutil

from pyspark.sql import DataFrame, SparkSession

from pickwise.cli.options import CommandAdder, Options, read_feed
from pickwise.functions import filters
from pickwise.functions.splits import SplitRatios
from pickwise.operators import audits, matches, records
from pickwise.operators.splitters import leading_elements
from pickwise.plans import collect, compact, match_table, salvage
from pickwise.sources.listing import make_http_page_reader, read_listing
from pickwise.sources.store import MatchStore, read_files


def add_commands(add_command: CommandAdder) -> None:
    collect_parser = add_command("collect", _collect, "feed", "store")
    collect_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the files that a stopped run left behind",
    )
    for sub in (collect_parser, add_command("backfill", _backfill, "feed", "store")):
        sub.add_argument("--start-id", type=int, help="take the matches below this id")
        sub.add_argument(
            "--batch-size",
            type=int,
            default=collect.BATCH_SIZE,
            help="matches per file",
        )
    collect_parser.add_argument(
        "--limit",
        type=int,
        default=collect.RUN_LIMIT,
        help="end with the batch that reaches it",
    )

    sub = add_command("fetch", _fetch, "store")
    sub.add_argument(
        "--url",
        required=True,
        help="the service's listing, with {cursor} for the id to stay below",
    )
    sub.add_argument(
        "--stop-id",
        type=int,
        default=0,
        help="for a new store, take only the matches above this id",
    )
    sub.add_argument(
        "--tasks", type=int, default=8, help="requests that may be open at once"
    )

    add_command("fill-holes", _fill_holes, "feed", "store")
    add_command("repack", _repack, "input", "store")
    add_command("repair-state", _repair_state, "store", returns_df=True)
    add_command("convert", _convert, "input", returns_df=True)
    add_command("quarantine", _quarantine, "input", returns_df=True)
    sub = add_command("salvage", _salvage, "input", "output", returns_df=True)
    sub.add_argument(
        "--splitter",
        type=pkgutil.resolve_name,
        default=leading_elements,
        metavar="MODULE:FUNCTION",
    )
    sub = add_command("read-range", _read_range, "store", "index", returns_df=True)
    sub.add_argument("--above", type=int)
    sub.add_argument("--below", type=int)
    add_command("merge", _merge, "feed", "table").add_argument(
        "--input", help="batch files to start a new table from"
    )
    add_command("lookup", _lookup, "feed", returns_df=True).add_argument(
        "match_id", type=int
    )

    sub = add_command("compact", _compact, "input", "output")
    sub.add_argument("--minimum-rank", type=int, default=filters.COMPACTION_MIN_RANK)
    sub.add_argument("--split", action=argparse.BooleanOptionalAction, default=True)
    sub.add_argument(
        "--ratios", type=float, nargs=3, default=(), metavar=("TRAIN", "VAL", "TEST")
    )
    sub.add_argument(
        "--files-per-split",
        type=int,
        help="by default the number of files follows from their size",
    )
    add_command("register", _register, "dataset", "catalog", returns_df=True)


def _collect(spark: SparkSession, options: Options) -> dict:
    """Ingest matches newer than the latest stored match."""
    store = MatchStore(spark, options.store)
    limits = options.start_id, options.limit, options.batch_size
    return _summarize_collection(
        collect.collect(
            read_feed(spark, options), store, *limits, resume=options.resume
        )
    )


def _fetch(spark: SparkSession, options: Options) -> dict:
    """Ingest new matches directly from the match service's paginated API."""
    store = MatchStore(spark, options.store)
    feed_df = read_listing(
        spark,
        make_http_page_reader(options.url),
        store.boundaries().latest or options.stop_id,
        tasks=options.tasks,
    )
    return _summarize_collection(
        collect.collect(feed_df, store, limit=None, resume=True)
    )


def _backfill(spark: SparkSession, options: Options) -> dict:
    """Backfill all matches below a start id, which defaults to the latest stored id."""
    store = MatchStore(spark, options.store)
    start_id = (
        store.boundaries().latest if options.start_id is None else options.start_id
    )
    return _summarize_collection(
        collect.backfill(
            read_feed(spark, options), store, start_id, batch_size=options.batch_size
        )
    )


def _fill_holes(spark: SparkSession, options: Options) -> dict:
    """Ingest only the matches missing from the store's recorded id range."""
    return _summarize_collection(
        collect.fill_holes(read_feed(spark, options), MatchStore(spark, options.store))
    )


def _repack(spark: SparkSession, options: Options) -> dict:
    """Deduplicate matches from batch files and write them to a new store in full batches."""
    return _summarize_collection(
        collect.repack(
            read_files(spark, options.input), MatchStore(spark, options.store)
        )
    )


def _repair_state(spark: SparkSession, options: Options) -> DataFrame:
    """Extend the id range in the store's state file to cover its batch files."""
    return collect.repair_state(
        read_files(spark, options.store), MatchStore(spark, options.store)
    )


def _convert(spark: SparkSession, options: Options) -> DataFrame:
    """Parse batch files into a typed table."""
    return records.typed_matches(read_files(spark, options.input))


def _quarantine(spark: SparkSession, options: Options) -> DataFrame:
    """List invalid files and records with their rejection reasons."""
    return audits.faults(read_files(spark, options.input))


def _salvage(spark: SparkSession, options: Options) -> DataFrame:
    """Recover complete match records from truncated and unexpected files."""
    return salvage.salvage(
        read_files(spark, options.input), options.output, options.splitter
    ).report()


def _read_range(spark: SparkSession, options: Options) -> DataFrame:
    """Refresh the store's index and read the records between two ids, skipping files outside that range."""
    store = MatchStore(spark, options.store)
    store.update_index(options.index)
    return store.records_between(options.index, options.above, options.below)


def _merge(spark: SparkSession, options: Options) -> dict:
    """Upsert the feed into a table with one row per match."""
    table = match_table.open_table(spark, options.table)
    if options.input and not table.exists():
        match_table.load(table, read_files(spark, options.input))
    match_table.merge(table, read_feed(spark, options))
    return dict(table.read().groupBy("action").count().collect())


def _lookup(spark: SparkSession, options: Options) -> DataFrame:
    """Show the current version of one match."""
    return matches.find_match(read_feed(spark, options), options.match_id)


def _compact(spark: SparkSession, options: Options) -> dict:
    """Compact batch files into a dataset of valid high-rank matches."""
    ratios = SplitRatios(*options.ratios) if options.split else None
    return compact.compact(
        spark,
        options.input,
        options.output,
        options.minimum_rank,
        ratios,
        options.files_per_split,
    )


def _register(spark: SparkSession, options: Options) -> DataFrame:
    """Validate a dataset and register it in a manifest table."""
    return compact.register(spark, options.dataset, options.catalog)


def _summarize_collection(collection: collect.Collection) -> dict:
    skipped = {"skipped": collection.skipped._asdict()} if collection.skipped else {}
    return {"matches": collection.matches, **collection.state._asdict(), **skipped}
