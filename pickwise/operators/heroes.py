"""Hero statistics: win rates, synergies and counters.

Inputs are valid drafts with a non-null ``radiant_win``. A team is its set of heroes, excluding padding. Each draft
explodes into a small, fixed number of rows that are pre-aggregated before any shuffle, so popular heroes cause no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    struct,
    try_divide,
    when,
)

from pickwise.functions import filters, teams
from pickwise.game import PADDING_ID
from pickwise.operators.columns import evaluate_once
from pickwise.operators.drafts import with_hero_names
from pickwise.operators.joins import with_patch
from pickwise.operators.ordering import rank_within_groups
from pickwise.session import materialize


def team_results(drafts: DataFrame) -> DataFrame:
    """Explode each draft into one row per team, with its set of ``heroes`` and a ``won`` flag."""
    draft = col("draft")
    radiant_win = col("radiant_win")
    sides = [(teams.radiant(draft), radiant_win), (teams.dire(draft), ~radiant_win)]
    results = (
        struct(teams.hero_set(team).alias("heroes"), won.alias("won"))
        for team, won in sides
    )
    return drafts.select("*", inline(array(*results)))


def compute_win_rates(
    drafts: DataFrame, patches: DataFrame, heroes: DataFrame
) -> DataFrame:
    """Compute each hero's pick rate and win rate per patch and rank band."""
    # Hero sets never contain the padding id, so appending it counts the teams per patch and rank band in the same pass.
    results_df = team_results(
        with_patch(drafts, patches).select("*", filters.rank_band())
    )
    padded_df = results_df.withColumn("heroes", array_append("heroes", PADDING_ID))
    counts_df = materialize(
        _count_picks_and_wins(padded_df, "patch_name", "rank_band"), "hero-counts"
    )
    counts_df = counts_df.withColumn("cell", struct("patch_name", "rank_band"))
    is_total = col("hero_id") == PADDING_ID
    totals_df = counts_df.where(is_total).select(
        "cell", (col("picks") / 2).alias("matches")
    )
    return with_hero_names(
        counts_df.where(~is_total).join(totals_df, "cell"), heroes
    ).select(
        "patch_name",
        "rank_band",
        "hero_id",
        "localized_name",
        "picks",
        "wins",
        (col("wins") / col("picks")).alias("win_rate"),
        (col("picks") / col("matches")).alias("pick_rate"),
    )


def compute_patch_shifts(drafts: DataFrame, patches: DataFrame) -> DataFrame:
    """Compare each hero's win rate in each patch with the immediately preceding patch and label the ``trend``."""
    counts_df = materialize(
        _count_picks_and_wins(team_results(with_patch(drafts, patches)), "patch_name"),
        "hero-counts",
    )
    patch_window = Window.orderBy(asc_nulls_first("start_date"), "patch_name")
    patch_pairs_df = patches.select(
        "patch_name", lag("patch_name").over(patch_window).alias("previous_patch")
    )
    previous_counts_df = counts_df.withColumnsRenamed(
        {
            "patch_name": "previous_patch",
            "picks": "previous_picks",
            "wins": "previous_wins",
        }
    )
    # Cross-multiply as decimals to compare the two rates exactly and without overflow.
    current_scaled = col("wins").cast("decimal(18, 0)") * col("previous_picks")
    previous_scaled = col("previous_wins").cast("decimal(18, 0)") * col("picks")
    return (
        counts_df.join(patch_pairs_df, "patch_name")
        .join(previous_counts_df, ["previous_patch", "hero_id"])
        .select(
            "patch_name",
            "hero_id",
            "previous_patch",
            "picks",
            "previous_picks",
            (col("wins") / col("picks")).alias("win_rate"),
            (col("previous_wins") / col("previous_picks")).alias("previous_win_rate"),
            when(current_scaled > previous_scaled, "up")
            .when(current_scaled < previous_scaled, "down")
            .otherwise("same")
            .alias("trend"),
        )
    )


def compute_synergies(drafts: DataFrame) -> DataFrame:
    """Compute each teammate pair's win rate and its ``lift`` over the mean of their individual win rates."""
    hero_id = col("hero_id")
    other_id = col("other_hero_id")
    # Keep self-pairs to get each hero's individual stats in the same pass.
    pairs_df = materialize(
        team_results(drafts)
        .select("heroes", "won", explode("heroes").alias("hero_id"))
        .select("hero_id", "won", explode("heroes").alias("other_hero_id"))
        .where(hero_id <= other_id)
        .groupBy(_cast_id("hero_id"), _cast_id("other_hero_id"))
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
        .withColumn("win_rate", col("wins") / col("games")),
        "hero-pairs",
    )
    self_pairs_df = pairs_df.where(hero_id == other_id)
    lift = try_divide(col("win_rate"), (col("own_rate") + col("other_rate")) / 2)
    return (
        pairs_df.where(hero_id < other_id)
        .join(
            self_pairs_df.select("hero_id", col("win_rate").alias("own_rate")),
            "hero_id",
        )
        .join(
            self_pairs_df.select("other_hero_id", col("win_rate").alias("other_rate")),
            "other_hero_id",
        )
        .select(*pairs_df.columns, lift.alias("lift"))
    )


def compute_counters(drafts: DataFrame) -> DataFrame:
    """Compute each hero's results against each opponent, ranked so that ``place`` 1 has the lowest win rate."""
    draft = col("draft")
    games = col("games")
    wins = col("wins")
    teams_df = evaluate_once(
        drafts,
        radiant=teams.hero_set(teams.radiant(draft)),
        dire=teams.hero_set(teams.dire(draft)),
    )
    radiant_df = (
        teams_df.select("dire", "radiant_win", explode("radiant").alias("hero_id"))
        .select("hero_id", "radiant_win", explode("dire").alias("opponent_id"))
        .where(col("hero_id") != col("opponent_id"))
        .groupBy(_cast_id("hero_id"), _cast_id("opponent_id"))
        .agg(count("*").alias("games"), count_if("radiant_win").alias("wins"))
    )
    # Derive dire's results from the radiant aggregates, which halves the exploded rows per draft.
    dire_struct = struct(
        col("opponent_id").alias("hero_id"),
        col("hero_id").alias("opponent_id"),
        (games - wins).alias("wins"),
    )
    matchups_df = (
        radiant_df.select(
            "games",
            inline(array(struct("hero_id", "opponent_id", "wins"), dire_struct)),
        )
        .groupBy("hero_id", "opponent_id")
        .agg(F.sum(games).alias("games"), F.sum(wins).alias("wins"))
        .withColumn("win_rate", wins / games)
    )
    ranked_df = rank_within_groups(
        matchups_df, ["win_rate", desc("games"), "opponent_id"], keys=["hero_id"]
    )
    return ranked_df.select(*matchups_df.columns, col("place").cast("int"))


def _count_picks_and_wins(results_df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        results_df.select(*group_cols, "won", explode("heroes").alias("hero_id"))
        .groupBy(*group_cols, _cast_id("hero_id"))
        .agg(count("*").alias("picks"), count_if("won").alias("wins"))
    )


def _cast_id(col_name: str) -> Column:
    return col(col_name).cast("bigint").alias(col_name)
