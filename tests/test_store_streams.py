"""Tests for streaming and range reads on real store directories. Empty, truncated and unrelated files are synthetic."""

import json
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pickwise.sources import store as store_source
from pickwise.sources.folders import Folder
from pickwise.sources.pages import LISTING_SCHEMA, read_pages
from pickwise.sources.store import MatchStore, StorePages, watch_files
from pickwise.streaming import store
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    at,
    record,
    snapshot,
    stop,
    read_table_rows,
    collect_tuples,
)


@pytest.fixture
def watched(tmp_path):
    (tmp_path / "store").mkdir()
    return tmp_path / "store"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def fetched(tmp_path, monkeypatch):
    """Yield a function that returns the names of the files read by Spark tasks since its last call."""
    log_path = tmp_path / "fetched.txt"
    log_path.touch()

    class LoggingStorePages(StorePages):
        def fetch(self, name):
            with log_path.open("a") as log_file:
                log_file.write(f"{name}\n")
            return self.folder.read(name)

    monkeypatch.setattr(store_source, "StorePages", LoggingStorePages)
    with log_path.open() as log_file:
        yield lambda: sorted(log_file.read().split())


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )


def process_available(query):
    # Wait twice in case a file listing was already in progress when the file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def assert_output_matches_store(spark, store_dir, output):
    expected = []
    for file in store_dir.glob("*.json"):
        if file.stem.isdigit():
            records = by_hand.parse_stored_records(file.name, file.read_text()) or [
                (-1, None, None)
            ]
            expected += [
                (file.name, *metadata, by_hand.canonicalize(element))
                for *metadata, element in records
            ]
    rows = collect_tuples(store.mirror_table(spark, output).read().drop("version"))
    assert_same_rows(
        [(*row, by_hand.canonicalize(text)) for *row, text in rows], expected
    )


def test_running_mirror_reads_only_added_and_replaced_files(
    spark, awkward_dir, watched, output, fetched
):
    write_files(
        watched,
        {
            file["file_name"]: file["payload"]
            for file in read_table_rows(awkward_dir, "stored_files")
        },
    )
    query = store.mirror_files(
        watch_files(spark, watched, output), output, "100 milliseconds"
    )
    changes = [
        {
            "900.json": [record(900, duration=1), 5, record(900)],
            "3.json": "[{",
            "100.json": [record(1)],
            "77.json": "",
        },
        {
            "900.json": [record(900, duration=2), 5, record(900)],
            "100.json": "",
            "3.json": [record(3)],
        },
    ]
    try:
        process_available(query)
        assert "cache.json" not in fetched()
        for files in changes:
            write_files(watched, files)
            before = snapshot(watched)
            process_available(query)
            assert set(fetched()) == set(files) and snapshot(watched) == before
            assert_output_matches_store(spark, watched, output)
    finally:
        query.stop()
    store.mirror_table(spark, output).compact()
    assert_output_matches_store(spark, watched, output)


def test_mirror_resumes_from_offset_after_mid_batch_failure(
    spark, watched, output, fetched, monkeypatch
):
    def run_mirror():
        store.mirror_files(
            watch_files(spark, watched, output), output
        ).awaitTermination()

    write_files(watched, {"1.json": [record(1)], "2.json": [record(2)]})
    run_mirror()
    write_files(watched, {"3.json": [record(3)]})
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patched.setattr("pickwise.sources.parts.PartedTable.append", stop)
        run_mirror()
    write_files(
        watched, {"2.json": [record(20)], "3.json": [record(30)], "4.json": [record(4)]}
    )
    fetched()
    run_mirror()
    assert set(fetched()) == {"2.json", "3.json", "4.json"}
    assert_output_matches_store(spark, watched, output)
    assert Folder.at(spark, f"{output}/listings").read_parquet().column_names == [
        *LISTING_SCHEMA.names,
        "listing_no",
    ]


def test_totals_count_empty_files_and_reflect_replacements(spark, watched, output):
    batches = [
        (
            {
                "9.json": '[{"match_id": 9}, 5, {"match_id": 9}]',
                "4.json": "",
                "3[1].json": "[]",
            },
            (9, 9, 2, 1, 1),
        ),
        (
            {
                "4.json": '[{"match_id": 4}]',
                "9.json": '[{"match_id":9},{"match_id":8}]',
                "1.json": "[",
            },
            (4, 9, 3, 2, 1),
        ),
        ({"9.json": "[", "cache.json": '{"latest": 99}'}, (4, 9, 1, 1, 2)),
        ({"9.json": '[{"match_id": 8}]'}, (4, 9, 2, 2, 1)),
    ]
    for files, expected_totals in batches:
        write_files(watched, files)
        store.track_totals(
            watch_files(spark, watched, output), output
        ).awaitTermination()
        assert collect_tuples(store.read_tracked_totals(spark, output)) == [
            expected_totals
        ]


def test_range_read_prunes_files_by_id_bounds_regardless_of_file_name(
    spark, watched, fetched, tmp_path
):
    def read_ids_between(lower, upper):
        return sorted(
            row["match_id"]
            for row in match_store.records_between(index_path, lower, upper).collect()
        )

    match_store = MatchStore(spark, watched)
    index_path = tmp_path / "index"
    ids_by_file = {
        "10.json": (10, 5),
        "20.json": (20, 11),
        "30.json": (30, 21),
        "1.json": (1, 99),
        "2.json": (),
    }
    write_files(
        watched,
        {name: list(map(record, ids)) for name, ids in ids_by_file.items()}
        | {"3.json": "", "x.json": "[]"},
    )
    match_store.update_index(index_path)
    assert len(fetched()) == 6
    assert read_ids_between(10, 21) == [11, 20] and fetched() == ["1.json", "20.json"]
    assert read_ids_between(99, None) == [] and fetched() == []

    write_files(watched, {"10.json": [record(10), record(15), record(2**63 - 1)]})
    assert read_ids_between(10, 21) == [11, 15, 20] and fetched() == [
        "1.json",
        "10.json",
        "20.json",
    ]
    match_store.update_index(index_path)
    assert fetched() == ["10.json"]
    assert read_ids_between(None, 10) == [1] and fetched() == ["1.json"]


def test_read_pages_accepts_custom_reader(spark):
    @dataclass
    class FakePageReader:
        """Page reader where page n covers match IDs 10 * n through 10 * n + 9."""

        wanted: range

        def listing(self):
            rows = [
                (str(page_no), 1, at(0), 10 * page_no, 10 * page_no + 9)
                for page_no in range(1000)
            ]
            return pa.table(list(map(list, zip(*rows))), schema=LISTING_SCHEMA)

        def fetch(self, name):
            assert int(name) in self.wanted
            return None if name == "41" else f"page {name}".encode()

    pages_df = read_pages(spark, FakePageReader(range(40, 72))).where(
        "max_match_id >= 409 AND min_match_id <= 710"
    )
    assert pages_df.rdd.getNumPartitions() > 1
    assert sorted(collect_tuples(pages_df.select("payload"))) == [
        (f"page {page_no}",) for page_no in range(40, 72) if page_no != 41
    ]
