import datetime as dt

import pytest
from pyspark.sql.functions import col, lit

from pickwise.plans import day_table
from pickwise.plans.day_table import DayPartitionedTable
from pickwise.sources.tables import read_with_schema
from tests.helpers import (
    Stop,
    at,
    make_df,
    sum_scan_metric,
    served,
    snapshot,
    collect_tuples,
    write_parquet,
)

MIDNIGHT = 1_672_531_200


def day(offset):
    return dt.date(2023, 1, 1) + dt.timedelta(offset)


def make_match_on_day(
    match_id, day_offset, fetch_minutes=0, start_second=3600, **overrides
):
    return served(
        match_id,
        fetch_minutes,
        start_time=MIDNIGHT + 86_400 * day_offset + start_second,
        **overrides,
    )


INITIAL_ROWS = [
    make_match_on_day(1, 0),
    make_match_on_day(1, 0),
    make_match_on_day(2, 1),
    make_match_on_day(3, 2),
    make_match_on_day(4, 3),
    make_match_on_day(5, 3),
    served(6, start_time=None),
]
# Match 2 moves to another day and empties its old partition, match 4 is only redelivered, and match 7 has no valid day.
UPDATE_ROWS = [
    make_match_on_day(2, 2, 10),
    make_match_on_day(4, 3, 10),
    served(7, 10, start_time=-1),
    make_match_on_day(8, 9, 20),
]
EXPECTED_AFTER_UPDATE = {
    (1, day(0), at(0)),
    (2, day(2), at(10)),
    (3, day(2), at(0)),
    (4, day(3), at(10)),
    (5, day(3), at(0)),
}
EXPECTED_AFTER_UPDATE |= {(6, None, at(0)), (7, None, at(10))}


@pytest.fixture
def feed(spark):
    return make_df(spark, "match_feed", INITIAL_ROWS + UPDATE_ROWS)


@pytest.fixture
def table(spark, tmp_path, feed):
    partitioned_table = DayPartitionedTable(spark, tmp_path / "days")
    assert partitioned_table.load(feed, at(10)) == [
        day(0),
        day(1),
        day(2),
        day(3),
        None,
    ]
    return partitioned_table


def content(table):
    rows = collect_tuples(table.read().select("match_id", "match_day", "fetched_at"))
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("since", [None, at(10)])
def test_load_writes_only_changed_partitions_and_is_idempotent(
    table, feed, tmp_path, since
):
    before = snapshot(tmp_path)
    original_df = table.read()
    unchanged_files = table.read([day(0)]).inputFiles()
    assert table.load(feed, at(20), since) == [day(1), day(2), day(3), None]
    assert (
        content(table) == EXPECTED_AFTER_UPDATE
        and table.read([day(0)]).inputFiles() == unchanged_files
    )
    assert (
        before.items() < snapshot(tmp_path).items()
        and original_df.count() == 6
        and len(table.superseded()) == 4
    )
    before = snapshot(tmp_path)
    assert table.load(feed, at(20), since) == [] and snapshot(tmp_path) == before


@pytest.mark.parametrize("since", [None, at(10)])
def test_retry_completes_load_interrupted_between_partitions(
    table, feed, monkeypatch, since
):
    original_write = day_table.write_partitions

    def write_one_partition_then_fail(df, *args):
        original_write(df.where(col("match_day") == day(2)), *args)
        raise Stop

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(day_table, "write_partitions", write_one_partition_then_fail)
        table.load(feed, at(20), since)
    assert (
        table.load(feed, at(20), since) == [day(1), day(3), None]
        and content(table) == EXPECTED_AFTER_UPDATE
    )


def test_load_preserves_extra_columns_and_repopulates_emptied_partition(spark, table):
    assert (
        len(table.load(make_df(spark, "match_feed", []))) == 5
        and content(table) == set()
    )
    table.load(
        make_df(spark, "match_feed", [make_match_on_day(9, 1)]).withColumn(
            "league", lit(3)
        )
    )
    assert collect_tuples(table.read().select("match_id", "match_day", "league")) == [
        (9, day(1), 3)
    ]


def test_read_patch_prunes_partitions_and_includes_both_midnight_boundaries(
    spark, tmp_path
):
    boundary_rows = [
        make_match_on_day(100 + i, *time_args)
        for i, time_args in enumerate([(2, 0, -1), (2, 0, 0), (4, 0, 0), (4, 0, 1)])
    ]
    ineligible_rows = [
        make_match_on_day(200, 3, avg_rank_tier=29),
        make_match_on_day(201, 3, dire_team="6,7"),
        served(202, start_time=None),
    ]
    out_of_range_rows = [served(300, start_time=-5), served(301, start_time=2**62)]
    table = DayPartitionedTable(spark, tmp_path / "days")
    table.load(
        make_df(
            spark,
            "match_feed",
            [
                *(make_match_on_day(i, i) for i in range(8)),
                *boundary_rows,
                *ineligible_rows,
                *out_of_range_rows,
            ],
        )
    )
    periods = {
        "old": (None, day(2)),
        "middle": (day(2), day(4)),
        "new": (day(4), None),
        "reversed": (day(4), day(2)),
    }
    patch_rows = [
        {"patch_name": name, "start_date": start, "end_date": end}
        for name, (start, end) in periods.items()
    ]
    write_parquet(tmp_path / "patches.parquet", "game_patches", patch_rows)
    patches = read_with_schema(spark, tmp_path / "patches.parquet", "game_patches")

    def read_match_ids(patch_name):
        return {
            match_id
            for (match_id,) in collect_tuples(
                table.read_patch(patches, patch_name).select("match_id")
            )
        }

    assert read_match_ids("old") == {0, 1, 100, 101, 300} and read_match_ids("new") == {
        4,
        5,
        6,
        7,
        102,
        103,
        301,
    }
    assert read_match_ids("reversed") == read_match_ids("missing") == set()
    # Corrupt the other partitions' files so the read fails unless they are pruned.
    for file in (tmp_path / "days").rglob("*.parquet"):
        if not any(str(day(offset)) in str(file) for offset in (2, 3, 4)):
            file.write_bytes(b"spoilt" * 10)
    assert read_match_ids("middle") == {2, 3, 101, 102}
    assert sum_scan_metric(table.read_patch(patches, "middle"), "numFiles") == 3 + 2
