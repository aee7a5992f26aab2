"""Hero lineup and itemset statistics, computed without shuffling every combination, as there are too many."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)

from pickwise.functions import teams
from pickwise.game import TEAM_SIZE
from pickwise.operators.columns import evaluate_once
from pickwise.operators.heroes import team_results
from pickwise.session import materialize

# Sketches are merged in this many groups first, so that no task receives one from every partition.
_MERGE_GROUPS = 64
_POSITION_PAIRS = list(combinations(range(TEAM_SIZE), 2))


def lineups(drafts: DataFrame) -> DataFrame:
    """Explode each draft into one row per side, adding ``lineup``: its five hero ids, sorted, as a string."""
    side_lineups = (
        teams.format_hero_ids(sort_array(side(col("draft"))))
        for side in (teams.radiant, teams.dire)
    )
    return drafts.withColumn("lineup", explode(array(*side_lineups)))


def estimate_distinct_lineups(drafts: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the team count and approximate distinct lineup count, per server cluster and overall.

    HyperLogLog sketches of the default precision have a standard error of about 0.8 percent. The overall row merges
    the per-cluster sketches, so the drafts are scanned once.
    """
    cluster_sketches = (
        lineups(drafts)
        .groupBy("cluster_id")
        .agg(
            count("*").alias("teams"),
            hll_sketch_agg("lineup", precision_bits).alias("sketch"),
        )
    )
    overall = cluster_sketches.agg(
        zeroifnull(F.sum("teams")).alias("teams"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        cluster_sketches.withColumn("scope", lit("cluster"))
        .unionByName(overall.withColumn("scope", lit("all")), allowMissingColumns=True)
        .select(
            "scope",
            "cluster_id",
            "teams",
            hll_sketch_estimate("sketch").alias("lineups"),
        )
    )


def find_popular_lineups(drafts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return approximate counts for all lineups played by at least ``min_share`` of teams, and none below half that.

    Each group of partitions builds one frequent-items sketch, and the counts are summed across groups. A sketch that
    tracks n items has an error of at most 5.25 / n of its teams. n is chosen to keep that within a quarter of
    ``min_share``, and the filter threshold lies halfway between the two guaranteed bounds.
    """
    max_items_tracked = math.ceil(21 / min_share)
    top_k = math.ceil(8 / min_share)
    return (
        lineups(drafts)
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            count("*").alias("teams"),
            expr(f"approx_top_k(lineup, {top_k}, {max_items_tracked})").alias("top"),
        )
        .agg(
            F.sum("teams").alias("all_teams"), flatten(collect_list("top")).alias("top")
        )
        .select("all_teams", inline("top").alias("lineup", "teams"))
        .groupBy("lineup")
        .agg(F.sum("teams").alias("teams"), F.max("all_teams").alias("all_teams"))
        .where(col("teams") >= 0.75 * min_share * col("all_teams"))
    )


def find_frequent_itemsets(drafts: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return exact team and win counts for sets of two to five heroes with support of at least ``1 / inverse_support``.

    The first pass counts pairs. A team has at most ten, so at most ``10 * inverse_support`` pairs are frequent for any
    input. A larger set can only be frequent if all its pairs are (Apriori), so the second pass counts only those sets.
    """
    results = materialize(team_results(drafts).select("heroes", "won"), "teams")
    count_aggs = [count("*").alias("teams"), count_if("won").alias("wins")]
    is_frequent = col("teams") * inverse_support >= results.count()

    first, second = col("first"), col("second")
    frequent_pairs = (
        results.select("heroes", "won", explode("heroes").alias("first"))
        .select("first", "won", explode("heroes").alias("second"))
        .where(first < second)
        .groupBy(first, second)
        .agg(*count_aggs)
        .where(is_frequent)
        .select(
            array(first, second).alias("subset"),
            "teams",
            "wins",
            _pair_key(first, second).alias("key"),
        )
        .toArrow()
    )
    larger_itemsets = (
        _generate_candidate_itemsets(results, frequent_pairs["key"].to_pylist())
        .groupBy("subset")
        .agg(*count_aggs)
        .where(is_frequent)
    )
    itemsets = larger_itemsets.unionByName(
        drafts.sparkSession.createDataFrame(frequent_pairs.drop_columns("key"))
    )
    subset = col("subset")
    return itemsets.select(
        teams.format_hero_ids(subset).alias("hero_set"),
        F.size(subset).alias("set_size"),
        "teams",
        "wins",
    )


def _generate_candidate_itemsets(results: DataFrame, pair_keys: list[int]) -> DataFrame:
    """Return each ``subset`` of three or more of a team's heroes whose pairs are all in ``pair_keys``."""
    in_list_sql = ", ".join([*(f"{key}L" for key in pair_keys), "NULL"])
    key_cols = {
        f"pair_{bit}": _pair_key(get("heroes", first), get("heroes", second))
        for bit, (first, second) in enumerate(_POSITION_PAIRS)
    }
    pair_mask = sum(
        when(expr(f"{name} IN ({in_list_sql})"), 1 << bit).otherwise(0)
        for bit, name in enumerate(key_cols)
    )
    position_sets = [
        positions
        for size in range(3, TEAM_SIZE + 1)
        for positions in combinations(range(TEAM_SIZE), size)
    ]
    candidates = (
        struct(
            lit(list(positions)).alias("positions"),
            _pair_bitmask(positions).alias("needs"),
        )
        for positions in position_sets
    )
    return (
        evaluate_once(results.withColumns(key_cols), has=pair_mask)
        .where(bit_count("has") >= 3)
        .select("heroes", "won", "has", inline(array(*candidates)))
        .where(col("has").bitwiseAND(col("needs")) == col("needs"))
        .select(
            transform("positions", lambda position: get("heroes", position)).alias(
                "subset"
            ),
            "won",
        )
    )


def _pair_key(first: Column, second: Column) -> Column:
    """Encode two ids of up to nine digits as a bigint. A power-of-two factor causes hash collisions for small ids."""
    return first.cast("bigint") * 2_000_000_011 + second


def _pair_bitmask(positions: tuple[int, ...]) -> Column:
    """Return a bitmask with one bit set for each pair of the given team positions."""
    return lit(
        sum(1 << _POSITION_PAIRS.index(pair) for pair in combinations(positions, 2))
    )
