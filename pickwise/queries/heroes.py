"""Reports on heroes and hero combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import heroes, lineups
from pickwise.queries import inputs
from pickwise.sources.tables import read_table


def hero_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's pick and win rates per game patch and rank band."""
    patches_df = read_table(spark, data_dir, "game_patches")
    heroes_df = read_table(spark, data_dir, "heroes")
    return heroes.compute_win_rates(
        inputs.load_labelled_drafts(spark, data_dir), patches_df, heroes_df
    )


def hero_patch_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hero's win rate with the previous patch to show when a model needs retraining."""
    return heroes.compute_patch_shifts(
        inputs.load_labelled_drafts(spark, data_dir),
        read_table(spark, data_dir, "game_patches"),
    )


def teammate_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each teammate pair's win rate and its lift over the two heroes' mean individual win rate."""
    return heroes.compute_synergies(inputs.load_labelled_drafts(spark, data_dir))


def opponent_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's win rate against each opponent, ranked from lowest to highest."""
    return heroes.compute_counters(inputs.load_labelled_drafts(spark, data_dir))


def frequent_hero_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five heroes (minimum support: 1 in 500 teams) and count their wins."""
    return lineups.find_frequent_itemsets(inputs.load_labelled_drafts(spark, data_dir))


def approx_distinct_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lineups, per server cluster and overall."""
    return lineups.estimate_distinct_lineups(inputs.drafts(spark, data_dir))


def approx_popular_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lineups played by at least 1 in 1000 teams, with approximate counts."""
    return lineups.find_popular_lineups(inputs.drafts(spark, data_dir))
