"""A table with one row per match, initialized from the store and updated by upserts from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from pickwise.operators.audits import newest_copies
from pickwise.operators.matches import current_matches
from pickwise.operators.records import stored_records
from pickwise.schemas import CORE_FIELDS, record_schema
from pickwise.sources.parts import PartedTable, latest_by_key

# as_of is when the fields were last observed, and action is the type of their last change.
SCHEMA = (
    f"{record_schema('match_id', *CORE_FIELDS)}, action string, as_of timestamp_ntz"
)


def open_table(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, path, SCHEMA, "match_id", latest_by_key("match_id"))


def load(table: PartedTable, files: DataFrame) -> None:
    """Initialize the table with the latest stored record of each match, with ``action`` set to 'kept'."""
    if table.exists():
        raise ValueError(f"{table.folder.uri} has been loaded already")
    latest = newest_copies(stored_records(files))
    table.append(
        latest.select("match_id", *CORE_FIELDS, lit("kept"), "written_at").toDF(
            *table.read().columns
        )
    )


def merge(table: PartedTable, feed: DataFrame) -> None:
    """Upsert the feed into the table: insert new matches and update those refetched with different field values.

    Only matches that are new or were fetched after their stored ``as_of`` are written, in one atomic append. Merging
    the same feed again, or an older one, writes no rows.
    """
    fields = struct(*CORE_FIELDS)
    existing = table.lookup(feed).select(
        "match_id", fields.alias("stored"), "action", "as_of"
    )
    incoming = current_matches(feed).select(
        "match_id", fields.alias("served"), "fetched_at"
    )

    is_new = col("as_of").isNull()
    is_changed = ~col("served").eqNullSafe(col("stored"))
    upserts = incoming.join(existing, "match_id", "left").where(
        is_new | (col("fetched_at") > col("as_of"))
    )
    merged = upserts.select(
        "match_id",
        "served.*",
        when(is_new, "inserted")
        .when(is_changed, "updated")
        .otherwise(col("action"))
        .alias("action"),
        col("fetched_at").alias("as_of"),
    )
    table.append(merged)
