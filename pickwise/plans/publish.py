"""Incrementally publish a versioned training dataset from the store."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pickwise.functions import filters
from pickwise.functions.splits import SPLITS, SplitRatios
from pickwise.functions.times import in_period, to_naive_utc, utc_now
from pickwise.operators.records import whole_records
from pickwise.plans.compact import FILTER_FIELDS
from pickwise.sources.published import PublishedDataset
from pickwise.sources.store import read_files


def publish(
    spark: SparkSession,
    source: str,
    catalog: str,
    name: str,
    cutoff: dt.datetime | None = None,
    minimum_rank: int = filters.COMPACTION_MIN_RANK,
    ratios: SplitRatios = SplitRatios(),
    buckets: int | None = None,
) -> dict:
    """Publish the next dataset version from the store files written before ``cutoff`` and return its manifest.

    Each version extends the previous one with, for every unpublished match, the earliest full record that passes the
    compaction filter. Only files written since the previous cutoff are read, and published data is never rewritten.

    Rerunning with the cutoff of a completed version returns that version, as does a run without a cutoff that finds no
    new data. Output from an interrupted run belongs to no version. The first version fixes the minimum rank, the split
    ratios and the number of ``buckets``, which defaults to the shuffle partition count. Choose enough buckets that one
    bucket's IDs will always fit in a single task.
    """
    dataset = PublishedDataset(spark, catalog, name)
    cutoff = cutoff and to_naive_utc(cutoff)
    manifests = dataset.manifests()
    cutoff_iso = cutoff and cutoff.isoformat()
    last_manifest = manifests[-1] if manifests else {}
    buckets = (
        buckets
        or last_manifest.get("buckets")
        or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    config = {
        "minimum_rank": minimum_rank,
        "ratios": asdict(ratios),
        "buckets": buckets,
    }
    if any(last_manifest.get(key, value) != value for key, value in config.items()):
        raise ValueError(
            f"{last_manifest['dataset_ref']} was made by other rules than {config}; publish under another name"
        )
    if completed := [
        manifest
        for manifest in manifests
        if cutoff_iso and manifest["cutoff"] == manifest["read_to"] == cutoff_iso
    ]:
        return completed[0]
    since = last_manifest.get("read_to") and dt.datetime.fromisoformat(
        last_manifest["read_to"]
    )
    if since and cutoff and cutoff < since:
        raise ValueError(
            f"{last_manifest['dataset_ref']} already holds the files up to {since}"
        )

    files = read_files(spark, source).where(in_period(col("written_at"), since, cutoff))
    # More files may arrive before a future cutoff, so in that case the next run resumes from the latest file seen.
    watermark = (
        cutoff
        if cutoff and cutoff <= utc_now()
        else files.agg(F.max("written_at")).first()[0] or since
    )
    dataset_ref = f"{name}:v{len(manifests)}"
    part = f"p{uuid.uuid4().hex}"
    previous_parts = last_manifest.get("parts", [])
    with dataset.bucketed(buckets) as table:
        published = spark.table(table).where(col("part").isin(previous_parts))
        metadata_columns = {
            "added_in": lit(dataset_ref),
            "part": lit(part),
            "split": ratios.assign(col("match_id")),
        }
        new_records = filter_unpublished(
            get_first_candidates(files, minimum_rank), published, buckets
        ).withColumns(metadata_columns)
        new_records.select(published.columns).write.insertInto(table)
        split_counts = dict(
            spark.table(table)
            .where(col("part") == part)
            .groupBy("split")
            .count()
            .collect()
        )
    if last_manifest and not split_counts and last_manifest["cutoff"] == cutoff_iso:
        return last_manifest

    manifest = {
        "dataset_ref": dataset_ref,
        "source": str(source),
        "cutoff": cutoff_iso,
        "read_to": watermark and watermark.isoformat(),
        **config,
        "location": dataset.records.uri,
        "parts": [*previous_parts, part],
        "added": dict.fromkeys(SPLITS, 0) | split_counts,
        "created_at": utc_now().isoformat(),
    }
    dataset.record(len(manifests), manifest)
    return manifest


def get_first_candidates(files: DataFrame, minimum_rank: int) -> DataFrame:
    """Return each match's earliest record that passes the compaction filter. Tasks deduplicate before the shuffle."""
    eligible = whole_records(files, FILTER_FIELDS).where(
        filters.compaction_filter(minimum_rank)
    )
    row_number = F.row_number().over(
        Window.partitionBy("match_id").orderBy("written_at", "file_name", "element_no")
    )
    earliest = eligible.withColumn("place", row_number).where(col("place") == 1)
    renamed = earliest.withColumnsRenamed(
        {"file_name": "source_file", "record_json": "line_text"}
    )
    return renamed.select("match_id", "avg_rank_tier", "source_file", "line_text")


def filter_unpublished(
    candidates: DataFrame, published: DataFrame, buckets: int
) -> DataFrame:
    """Anti-join ``candidates`` against ``published``, a table bucketed by match_id into ``buckets`` buckets.

    Candidates are repartitioned to match the bucketing. Only the table's IDs are read, and they are neither shuffled
    nor broadcast. The result is partitioned like the table, so each task writes to one bucket.
    """
    published_ids = published.select("match_id").hint("merge")
    return candidates.repartition(buckets, "match_id").join(
        published_ids, "match_id", "left_anti"
    )
