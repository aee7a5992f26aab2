"""Reports and maintenance jobs for a match store held in the ``stored_files`` table.

Output goes to a new directory under ``spark.checkpoint.dir``; the jobs in ``plans`` take an explicit path instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from pickwise.functions import filters
from pickwise.operators import audits, records
from pickwise.plans import collect, match_table, sightings
from pickwise.plans.compact import compact
from pickwise.plans.day_table import DayPartitionedTable
from pickwise.plans.publish import publish
from pickwise.plans.salvage import salvage
from pickwise.session import create_local_df, materialize, new_scratch_path
from pickwise.sources.datasets import read_lines
from pickwise.sources.published import read_version
from pickwise.sources.store import MatchStore, read_files, read_saved_boundaries
from pickwise.sources.tables import read_table, table_path

VERSION_CUTOFFS = (datetime(2022, 11, 1), datetime(2022, 12, 1), None)
LOAD_CUTOFFS = (datetime(2023, 1, 1), datetime(2023, 2, 2), None)


def parse_stored_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the batch files into a typed Parquet table that also retains each record's JSON."""
    return materialize(
        records.typed_matches(_read_stored_files(spark, data_dir)), "typed-matches"
    ).drop("record_json")


def quarantine_stored_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine files and elements that compaction or training can't use, with their raw text and a reason."""
    return materialize(
        audits.faults(_read_stored_files(spark, data_dir)), "quarantine"
    ).drop("raw_text")


def audit_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch file against the collector's layout rules and detect overlaps caused by backfills."""
    return audits.file_report(_read_stored_files(spark, data_dir))


def record_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift by reporting each record key's JSON types and the id ranges they occur in."""
    return audits.key_profile(_read_stored_files(spark, data_dir))


def repair_boundary_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the saved id boundaries with the stored id range and write a state file that covers both."""
    return collect.repair_state(
        _read_stored_files(spark, data_dir),
        MatchStore(spark, new_scratch_path(spark, "repaired-state")),
    )


def repack_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store as full, deduplicated batches and verify the new files by reading them back."""
    target = MatchStore(spark, new_scratch_path(spark, "repacked-store"))
    verified_df = collect.verify(
        collect.repack(_read_stored_files(spark, data_dir), target), target
    )
    return verified_df.select(
        "file_name", "batch_no", "matches", "min_match_id", "rank_sum"
    )


def collect_whole_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and compact open-schema JSON records, and return each match's stored and compacted JSON."""
    store = MatchStore(spark, new_scratch_path(spark, "store"))
    dataset_path = new_scratch_path(spark, "dataset")
    collect.collect(
        records.lines_to_feed(read_lines(spark, table_path(data_dir, "dataset_lines"))),
        store,
        limit=None,
    )
    compact(spark, store.folder.uri, dataset_path)

    raw_df = records.whole_records(store.files(), fields=()).select(
        "file_name", col("record_json").alias("line_text")
    )
    stored_df = records.parse_lines(
        raw_df, fields=(), key_names=True
    ).withColumnRenamed("line_text", "stored_json")
    lines_df = records.parse_lines(read_lines(spark, dataset_path), fields=())
    compacted_df = lines_df.select(
        "match_id", "split", col("line_text").alias("compacted_json")
    )
    return stored_df.select("match_id", "file_name", "key_names", "stored_json").join(
        compacted_df, "match_id", "left"
    )


def upsert_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a match table from the store, upsert the feed into it, and return each match with its merge action."""
    table = match_table.open_table(spark, new_scratch_path(spark, "match-table"))
    match_table.load(table, _read_stored_files(spark, data_dir))
    match_table.merge(table, read_table(spark, data_dir, "match_feed"))
    return table.read().drop("as_of")


def uncollected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed matches missing from the store, and whether a scheduled run or only a backfill would fetch them."""
    state = read_saved_boundaries(read_table(spark, data_dir, "stored_files"))
    return audits.uncollected(
        read_table(spark, data_dir, "match_feed"),
        _read_stored_files(spark, data_dir),
        state,
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's id ranges that are missing from the store, for planning backfills."""
    return audits.gaps(
        read_table(spark, data_dir, "match_feed"), _read_stored_files(spark, data_dir)
    )


def publish_dataset_versions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = VERSION_CUTOFFS,
) -> DataFrame:
    """Publish a dataset version at each cutoff, adding only new matches, and return the union of all versions."""
    source = table_path(data_dir, "stored_files")
    catalog = new_scratch_path(spark, "catalog")
    refs = dict.fromkeys(
        publish(spark, source, catalog, "matches", cutoff)["dataset_ref"]
        for cutoff in cutoffs
    )
    version_dfs = (
        read_version(spark, f"{catalog}/{ref}").withColumn("dataset_ref", lit(ref))
        for ref in refs
    )
    columns = (
        "dataset_ref",
        "match_id",
        "split",
        "avg_rank_tier",
        "source_file",
        "added_in",
    )
    return reduce(DataFrame.union, version_dfs).select(*columns)


def reload_changed_days(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load a table partitioned by match day at each cutoff; report overwritten partitions and training rows per day."""
    feed_df = read_table(spark, data_dir, "match_feed")
    patches_df = read_table(spark, data_dir, "game_patches")
    table = DayPartitionedTable(spark, new_scratch_path(spark, "days"))
    report_dfs = []
    for load_no, (prev_cutoff, cutoff) in enumerate(zip([None, *cutoffs], cutoffs), 1):
        replaced_days = (
            {"match_day": day} for day in table.load(feed_df, cutoff, prev_cutoff)
        )
        stored_df = table.read().select("match_day", "match_id", "avg_rank_tier")
        replaced_df = create_local_df(
            spark, replaced_days, "match_day date"
        ).withColumn("replaced", lit(True))
        patch_matches_df = table.read_patch(patches_df, filters.TRAINING_PATCH).select(
            "match_day", "patch_name"
        )
        report_dfs += [
            df.withColumn("load_no", lit(load_no))
            for df in (stored_df, replaced_df, patch_matches_df)
        ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
        )
        .groupBy("load_no", "match_day")
        .agg(
            count("match_id").alias("matches"),
            zeroifnull(F.sum("avg_rank_tier")).alias("rank_sum"),
            (count("replaced") > 0).alias("replaced"),
            count("patch_name").alias("patch_matches"),
        )
    )


def salvage_damaged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete matches from truncated batch files and stray copies, and report which the store is missing."""
    return salvage(
        _read_stored_files(spark, data_dir), new_scratch_path(spark, "salvage")
    ).report()


def trace_listed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index match occurrences across the feed, the store and the prediction logs, then look up the listed matches."""
    index = sightings.SightingIndex(spark, new_scratch_path(spark, "sightings"))
    index.add(sightings.get_feed_sightings(read_table(spark, data_dir, "match_feed")))
    index.add(sightings.get_store_sightings(_read_stored_files(spark, data_dir)))
    index.add(
        sightings.get_prediction_sightings(
            read_table(spark, data_dir, "prediction_log")
        )
    )
    return index.trace(read_table(spark, data_dir, "parsed_listing"))


def _read_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "stored_files"))
