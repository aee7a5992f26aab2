"""Transform raw feed records into deduplicated matches, drafts and labelled examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from pickwise.functions import filters, teams
from pickwise.functions.splits import SplitRatios
from pickwise.game import NUM_HEROES
from pickwise.operators.columns import evaluate_once
from pickwise.operators.joins import try_broadcast
from pickwise.operators.ordering import assign_batches, latest
from pickwise.schemas import CORE_FIELDS

PAGE_SIZE = 100

# Pagination first narrows the id range using blocks of 2 ** _BLOCK_BITS consecutive ids.
_BLOCK_BITS = 18


def current_matches(feed: DataFrame, keep: Column | None = None) -> DataFrame:
    """Deduplicate the feed to the latest record per match. Only filters on match_id may be applied beforehand.

    ``keep`` filters the result. It is evaluated before the shuffle, so its input columns needn't be shuffled.
    """
    if keep is None:
        return latest(feed, ["match_id"], "fetched_at")
    return current_matches(feed.withColumn("_keep", keep)).where("_keep").drop("_keep")


def filter_by_id_range(
    df: DataFrame, above: int | None = None, below: int | None = None
) -> DataFrame:
    """Filter match_id by exclusive bounds, where None means unbounded. The predicates are pushed down to the scan."""
    if above is not None:
        df = df.where(col("match_id") > above)
    if below is not None:
        df = df.where(col("match_id") < below)
    return df


def valid_drafts(matches: DataFrame) -> DataFrame:
    """Filter to matches with five heroes per side and add the parsed ``draft``."""
    draft = teams.parse_draft(col("radiant_team"), col("dire_team"))
    return evaluate_once(matches.where(filters.valid_draft()), draft=draft)


def scorable_drafts(matches: DataFrame, num_heroes: int = NUM_HEROES) -> DataFrame:
    """Return the valid drafts whose hero ids are all in the model's vocabulary."""
    return valid_drafts(matches).where(teams.is_scorable(col("draft"), num_heroes))


def with_draft(matches: DataFrame) -> DataFrame:
    """Add the parsed ``draft`` to every match, or null if the draft is invalid."""
    draft = teams.parse_draft(col("radiant_team"), col("dire_team"))
    return evaluate_once(matches, draft=when(filters.valid_draft(), draft))


def label() -> Column:
    """Return the label column: 1.0 if radiant won, 0.0 if it lost."""
    return col("radiant_win").cast("double").alias("label")


def to_examples(
    matches: DataFrame, match_filter: Column | None = None, num_heroes: int = NUM_HEROES
) -> DataFrame:
    """Return scorable matches with a known outcome that pass ``match_filter`` (by default the training filter).

    Adds ``draft`` and ``label``.
    """
    predicate = filters.training_filter() if match_filter is None else match_filter
    return scorable_drafts(
        matches.where(filters.has_outcome() & predicate), num_heroes
    ).select("*", label())


def build_feed_examples(
    feed: DataFrame, match_filter: Column, ratios: SplitRatios = SplitRatios()
) -> DataFrame:
    """Build examples directly from the deduplicated feed, assigning the same ``split`` as compaction would."""
    return to_examples(current_matches(feed), match_filter).withColumn(
        "split", ratios.assign(col("match_id"))
    )


def find_match(feed: DataFrame, match_id: int) -> DataFrame:
    """Return the latest record for one match. Parquet statistics prune the row groups that can't contain it."""
    return current_matches(feed.where(col("match_id") == match_id))


def lookup_listed_ids(listing: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per distinct listed id, with its ``listings`` count, a ``found`` flag and its latest fields."""
    id_counts = listing.groupBy("match_id").agg(count("*").alias("listings"))
    if broadcast_ids := try_broadcast(id_counts.select("match_id")):
        feed = feed.join(broadcast_ids, "match_id", "left_semi")
    found = col("fetched_at").isNotNull().alias("found")
    return id_counts.join(current_matches(feed), "match_id", "left").select(
        "match_id", "listings", found, *CORE_FIELDS
    )


def get_page_below(
    feed: DataFrame, cursor: int | None = None, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest records for the ``size`` highest ids strictly below ``cursor``, with their rank as ``place``.

    The page lies within the ``size`` highest non-empty id blocks. Finding those scans only the id column and
    shuffles only block numbers. Full rows are then read for that id range only.
    """
    newest_first = desc("match_id")
    candidates = filter_by_id_range(feed, below=cursor)
    blocks = candidates.select(
        shiftright("match_id", _BLOCK_BITS).alias("block")
    ).distinct()
    lower_bound = (
        blocks.orderBy(desc("block"))
        .limit(size)
        .agg(shiftleft(F.min("block"), _BLOCK_BITS))
        .scalar()
    )
    page = (
        current_matches(candidates.where(col("match_id") >= lower_bound))
        .orderBy(newest_first)
        .limit(size)
    )
    return page.withColumn("place", row_number().over(Window.orderBy(newest_first)))


def paginate_ids(
    df: DataFrame, stop_id: int | None = None, size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the distinct ids above ``stop_id``, newest first, returning each page's cursor, id range and count."""
    ids = assign_batches(
        filter_by_id_range(df, above=stop_id).select("match_id").distinct(),
        size,
        [desc("match_id")],
    )
    # Duplicate the last id of each full page into the next page, where it serves as the cursor.
    page_offset = explode(sequence(lit(0), (col("place") % size == 0).cast("int")))
    id_in_page = when(col("ahead") == 0, col("match_id"))
    return (
        ids.withColumn("ahead", page_offset)
        .groupBy((col("batch_no") + col("ahead")).alias("page_no"))
        .agg(
            F.max(when(col("ahead") == 1, col("match_id"))).alias("cursor_id"),
            F.max(id_in_page).alias("max_match_id"),
            F.min(id_in_page).alias("min_match_id"),
            count(id_in_page).alias("matches"),
        )
        .where(col("matches") > 0)
    )
