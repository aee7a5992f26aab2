"""Match feed reports: parsing, filtering, pagination, dataset splits and data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, concat, explode, lit, when

from pickwise.functions import filters, teams
from pickwise.functions.splits import SplitRatios, match_bucket
from pickwise.game import TEAM_SIZE
from pickwise.operators import supply
from pickwise.operators.joins import with_patch
from pickwise.operators.matches import lookup_listed_ids, get_page_below, paginate_ids
from pickwise.queries import inputs
from pickwise.sources.store import read_saved_boundaries
from pickwise.sources.tables import read_table


def parse_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's teams into hero arrays and build the ten-slot draft if both teams are complete."""
    radiant = col("radiant_heroes")
    dire = col("dire_heroes")
    is_valid = filters.custom_filter(
        (array_size(radiant) == TEAM_SIZE) & (array_size(dire) == TEAM_SIZE)
    )
    return (
        read_table(spark, data_dir, "match_feed")
        .select("match_id", *teams.hero_lists())
        .withColumns(
            {"is_valid": is_valid, "draft": when(is_valid, concat(radiant, dire))}
        )
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches in three date ranges: up to the first known patch, within it, and from the latest patch on."""
    first_patch_start, first_patch_end = filters.PATCHES["patch_c"]
    range_filters = {
        "until": filters.date_range(end=first_patch_start),
        "between": filters.date_range(first_patch_start, first_patch_end),
        "since": filters.in_patch(filters.NEWEST_PATCH),
    }
    range_name = explode(
        array(*(when(condition, name) for name, condition in range_filters.items()))
    ).alias("range_name")
    return (
        inputs.matches(spark, data_dir)
        .select(range_name, "match_id", "start_time")
        .dropna(subset="range_name")
    )


def filter_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select an evaluation set of valid high-rank or latest-patch drafts, excluding the training patch."""
    is_high_rank = filters.min_rank(filters.COMPACTION_MIN_RANK)
    is_recent = filters.in_patch(filters.NEWEST_PATCH)
    condition = (
        (is_high_rank | is_recent)
        & ~filters.in_patch(filters.TRAINING_PATCH)
        & filters.valid_draft()
    )
    evaluation_df = inputs.matches(spark, data_dir, condition)
    return evaluation_df.select(
        "match_id", is_high_rank.alias("high_rank"), is_recent.alias("recent")
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches remaining after each compaction and training filter, per server cluster."""
    return supply.compute_filter_funnel(read_table(spark, data_dir, "match_feed"))


def label_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to its game patch, yielding null before the first patch and two rows on a shared boundary."""
    labelled_df = with_patch(
        inputs.matches(spark, data_dir),
        read_table(spark, data_dir, "game_patches"),
        how="left",
    )
    return labelled_df.select("match_id", "patch_name", "start_time")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the train, validation and test splits that compaction would produce from the full feed."""
    return supply.summarize_splits(
        inputs.matches(spark, data_dir, filters.compaction_filter())
    )


def split_custom_ratios(
    spark: SparkSession,
    data_dir: str,
    ratios: SplitRatios = SplitRatios(0.7, 0.15, 0.15),
) -> DataFrame:
    """Assign each match a bucket and a dataset split using custom split ratios."""
    match_id = col("match_id")
    match_ids_df = read_table(spark, data_dir, "match_feed").select(match_id).distinct()
    return match_ids_df.withColumns(
        {"bucket": match_bucket(match_id), "split": ratios.assign(match_id)}
    )


def keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest page of matches and the page immediately below the latest stored match ID."""
    feed_df = read_table(spark, data_dir, "match_feed")
    columns = "place", "match_id", "start_time", "radiant_team", "dire_team"

    def get_page(page_name: str, cursor: int | None) -> DataFrame:
        return get_page_below(feed_df, cursor).select(
            lit(page_name).alias("page"), *columns
        )

    return get_page("newest", None).unionByName(
        get_page("below_cursor", _latest_stored_id(spark, data_dir))
    )


def page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and cursors needed to paginate from the newest match down to the latest stored match ID."""
    return paginate_ids(
        read_table(spark, data_dir, "match_feed"), _latest_stored_id(spark, data_dir)
    )


def listing_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and cursors for all match IDs in the parsed listing, newest first."""
    return paginate_ids(read_table(spark, data_dir, "parsed_listing"))


def lookup_listed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest feed record for each match in the parsed listing, flagging those missing from the feed."""
    return lookup_listed_ids(
        read_table(spark, data_dir, "parsed_listing"),
        read_table(spark, data_dir, "match_feed"),
    )


def cluster_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match count, rolling 7-day total and longest gap between matches per server cluster and day."""
    return supply.compute_daily_volume(inputs.matches(spark, data_dir))


def approx_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag before matches appear in the feed, per server cluster, to guide the collection schedule."""
    return supply.estimate_fetch_lags(read_table(spark, data_dir, "match_feed"))


def _latest_stored_id(spark: SparkSession, data_dir: str) -> int | None:
    return read_saved_boundaries(read_table(spark, data_dir, "stored_files")).latest
