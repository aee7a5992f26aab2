import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if, pandas_udf

from pickwise.functions import filters, teams
from pickwise.functions.splits import SplitRatios
from pickwise.operators.matches import find_match, valid_drafts
from pickwise.sources.tables import read_table
from tests import by_hand
from tests.awkward import BAD_TEAMS, EDGE_CASE_TEAMS
from tests.helpers import make_df, served, collect_tuples


def ids(matches):
    return sorted(
        match_id for (match_id,) in collect_tuples(matches.select("match_id"))
    )


def test_parse_team_parses_valid_strings_and_returns_null_otherwise(spark):
    team_strings = [*BAD_TEAMS, *EDGE_CASE_TEAMS, ",".join(["12"] * 100_000)]
    feed = make_df(
        spark, "match_feed", [{"radiant_team": text} for text in team_strings]
    )
    assert collect_tuples(feed.select(teams.parse_team(col("radiant_team")))) == [
        (by_hand.parse_team(t),) for t in team_strings
    ]


def test_every_match_passes_a_filter_or_its_negation(spark, awkward_dir):
    predicates = [
        filters.valid_draft(),
        filters.min_rank(60),
        filters.date_range(),
        filters.in_patch("patch_d") | ~filters.min_rank(30),
        filters.training_filter() & filters.custom_filter(col("cluster_id") == 1),
    ]
    feed = read_table(spark, awkward_dir, "match_feed")
    for predicate in predicates:
        passed, failed = feed.agg(count_if(predicate), count_if(~predicate)).first()
        assert passed > 0 and failed > 0 and passed + failed == feed.count()


def test_pandas_udf_filter_composes_with_builtin_filters(spark):
    @pandas_udf("boolean")
    def is_long(duration: pd.Series) -> pd.Series:
        return (duration > 3600).astype("boolean").mask(duration.isna())

    rows = [
        served(1, duration=4000),
        served(2, duration=100),
        served(3),
        served(4, duration=4000, avg_rank_tier=10),
    ]
    feed = make_df(spark, "match_feed", rows)
    long_match_filter = filters.custom_filter(is_long("duration"))
    assert ids(feed.where(filters.min_rank(60) & long_match_filter)) == [1]
    assert ids(feed.where(filters.min_rank(60) & ~long_match_filter)) == [2, 3]


@pytest.mark.parametrize(
    ("ratios", "sizes"),
    [
        ((0.8, 0.1, 0.1), {"train": 801, "val": 100, "test": 99}),
        ((0.7, 0.2, 0.1), {"train": 701, "val": 200, "test": 99}),
        ((1, 0, 0), {"train": 1000}),
    ],
)
def test_boundary_buckets_are_assigned_to_earlier_split(spark, ratios, sizes):
    assert (
        dict(
            collect_tuples(
                spark.range(-500, 500)
                .groupBy(SplitRatios(*ratios).assign(col("id")))
                .count()
            )
        )
        == sizes
    )


@pytest.mark.parametrize(
    "ratios", [(0.8, 0.1, 0.2), (0.5, 0.1, 0.1), (1.2, -0.1, -0.1)]
)
def test_rejects_invalid_split_ratios(ratios):
    with pytest.raises(ValueError, match="add up to 1"):
        SplitRatios(*ratios)


def test_swapping_sides_twice_restores_the_draft(spark):
    swapped = teams.swap_sides(col("draft"))
    drafts = valid_drafts(make_df(spark, "match_feed", [served(1)])).select(
        swapped, teams.swap_sides(swapped)
    )
    assert collect_tuples(drafts) == [
        ([6, 7, 8, 9, 10, 1, 2, 3, 4, 5], list(range(1, 11)))
    ]


def test_find_match_returns_latest_version_and_preserves_nulls(spark):
    feed = make_df(
        spark,
        "match_feed",
        [served(1, 0), served(1, 5, avg_rank_tier=None), served(1, 2), served(2)],
    )
    assert collect_tuples(find_match(feed, 1).select("match_id", "avg_rank_tier")) == [
        (1, None)
    ]
    assert ids(find_match(feed, 3)) == []
