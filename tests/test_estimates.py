"""Check that sketch estimates match exact results within their stated error bounds."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from pickwise.queries import feed, heroes
from tests import by_hand
from tests.helpers import read_table_rows, collect_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_lineups(data_dir):
    drafts = (
        (match["cluster_id"], by_hand.valid_draft(match))
        for match in by_hand.read_latest_matches(data_dir)
    )
    return [
        (cluster_id, ",".join(map(str, sorted(team))))
        for cluster_id, draft in drafts
        if draft
        for team in (draft[:5], draft[5:])
    ]


def test_distinct_lineup_estimates_are_within_five_percent(spark, data_dir):
    exact = defaultdict(list, {("all", None): []})
    for cluster_id, lineup in read_lineups(data_dir):
        exact["cluster", cluster_id].append(lineup)
        exact["all", None].append(lineup)

    rows = collect_tuples(heroes.approx_distinct_lineups(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(list(exact))
    for scope, cluster_id, n_teams, estimate in rows:
        n_distinct = len(set(exact[scope, cluster_id]))
        assert n_teams == len(exact[scope, cluster_id])
        assert abs(estimate - n_distinct) <= max(2, 0.05 * n_distinct)


def test_popular_lineups_include_all_heavy_hitters_and_exclude_rare_lineups(
    spark, data_dir
):
    exact = Counter(lineup for _, lineup in read_lineups(data_dir))
    total = exact.total()

    rows = collect_tuples(heroes.approx_popular_lineups(spark, data_dir))
    assert {
        lineup for lineup, n_teams in exact.items() if n_teams >= 0.001 * total
    } <= {row[0] for row in rows}
    for lineup, estimate, reported_total in rows:
        assert reported_total == total
        assert exact[lineup] >= 0.0005 * total
        assert abs(estimate - exact[lineup]) <= 0.0005 * total


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    feed_rows = sorted(
        read_table_rows(data_dir, "match_feed"),
        key=lambda row: row["fetched_at"],
        reverse=True,
    )
    exact = defaultdict(list)
    for first_fetch in {row["match_id"]: row for row in feed_rows}.values():
        if first_fetch["start_time"] is not None:
            fetched_epoch = (
                first_fetch["fetched_at"] - dt.datetime(1970, 1, 1)
            ) // dt.timedelta(seconds=1)
            exact[first_fetch["cluster_id"]].append(
                fetched_epoch - first_fetch["start_time"]
            )

    rows = collect_tuples(feed.approx_fetch_lag(spark, data_dir))
    assert Counter(row[0] for row in rows) == Counter(list(exact))
    for cluster_id, count, *estimates in rows:
        lags = sorted(exact[cluster_id])
        assert count == len(lags) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = min(math.ceil((quantile + 0.005) * count), count)
            assert lags[low - 1] <= estimate <= lags[high - 1]
