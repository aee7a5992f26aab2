import pytest

from pickwise.plans import match_table
from pickwise.sources.folders import Folder
from tests.helpers import (
    Stop,
    make_df,
    record,
    count_rows_on_disk,
    served,
    stop,
    stored_file,
    collect_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    target_table = match_table.open_table(spark, tmp_path)
    files = [
        stored_file(
            "100.json", [record(match_id) for match_id in (100, 3, 2, 1)], minutes=10
        )
    ]
    match_table.load(target_table, make_df(spark, "stored_files", files))
    return target_table


def merge(table, *rows):
    match_table.merge(table, make_df(table.spark, "match_feed", rows))


def collect_rank_tiers(table):
    return sorted(
        collect_tuples(table.read().select("match_id", "avg_rank_tier", "action"))
    )


def test_merge_is_idempotent(table, tmp_path):
    feed = [
        served(1, 11, avg_rank_tier=None),
        served(2, 10, avg_rank_tier=5),
        served(3, 11),
        served(4, 0),
    ]
    expected = [
        (1, None, "updated"),
        (2, 70, "kept"),
        (3, 70, "kept"),
        (4, 70, "inserted"),
        (100, 70, "kept"),
    ]
    merge(table, *feed)
    files = set(tmp_path.rglob("*.parquet"))
    assert collect_rank_tiers(table) == expected
    merge(table, *feed)
    assert (
        collect_rank_tiers(table) == expected
        and set(tmp_path.rglob("*.parquet")) == files
    )


def test_stale_version_does_not_overwrite_newer_unchanged_record(table):
    merge(table, served(1, 30))
    merge(table, served(1, 20, avg_rank_tier=5))
    assert collect_rank_tiers(table)[0] == (1, 70, "kept")


def test_interrupted_merge_leaves_table_unchanged(table, monkeypatch):
    rows_before = collect_rank_tiers(table)
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(Folder, "write_json", stop)
        merge(table, served(4))
    assert collect_rank_tiers(table) == rows_before
    merge(table, served(4))
    assert collect_rank_tiers(table) == sorted([*rows_before, (4, 70, "inserted")])


def test_merge_does_not_rewrite_existing_files(spark, table, tmp_path):
    files_before = table.read().inputFiles()
    reopened_table = match_table.open_table(spark, tmp_path)
    merge(reopened_table, served(4), served(1, 11, avg_rank_tier=5))
    assert (
        set(files_before) < set(reopened_table.read().inputFiles())
        and reopened_table.superseded() == []
    )
    assert count_rows_on_disk(tmp_path) == 4 + 2


def test_compaction_preserves_rows_and_lists_superseded_partitions(table, tmp_path):
    merge(table, served(4), served(1, 11, avg_rank_tier=5))
    rows_before = collect_rank_tiers(table)
    snapshot_df = table.read()
    table.compact()
    assert (
        collect_rank_tiers(table) == rows_before
        and table.history().count() == snapshot_df.count() == 5
    )
    assert table.superseded() == [f"file://{tmp_path}/_part={part}" for part in (1, 2)]
    merge(table, served(1, 12, avg_rank_tier=6))
    assert collect_rank_tiers(table) == [(1, 6, "updated"), *rows_before[1:]]


def test_load_rejects_already_loaded_table(spark, table):
    with pytest.raises(ValueError, match="loaded already"):
        match_table.load(table, make_df(spark, "stored_files", []))
