import datetime as dt
import json
import random

import pytest

from pickwise.plans.publish import publish, filter_unpublished
from pickwise.sources.datasets import read_examples, read_lines
from pickwise.sources.published import PublishedDataset, read_version
from tests.helpers import (
    Stop,
    at,
    collect_plan_nodes,
    record,
    snapshot,
    stop,
    stored_file,
    collect_tuples,
    write_parquet,
)

FILES = [
    stored_file(
        "9.json",
        [
            record(9, avg_rank_tier=59),
            record(850, note={"a": [1]}),
            record(850, avg_rank_tier=61),
        ],
    ),
    stored_file(
        "90.json", [record(850, avg_rank_tier=62), record(5, avg_rank_tier=None)]
    ),
    stored_file(
        "8.json", [record(850, avg_rank_tier=63), record(9), record(-1)], minutes=10
    ),
]
EXPECTED_V0 = [(850, "val", 70, "9.json", "matches:v0")]
EXPECTED_V1 = [
    (-1, "test", 70, "8.json", "matches:v1"),
    (9, "train", 70, "8.json", "matches:v1"),
    *EXPECTED_V0,
]


@pytest.fixture
def run(spark, tmp_path):
    write_parquet(tmp_path / "store.parquet" / "0.parquet", "stored_files", FILES)

    def publish_until(cutoff, **options):
        return publish(
            spark,
            tmp_path / "store.parquet",
            tmp_path / "it's a catalog",
            "matches",
            cutoff,
            **options,
        )

    return publish_until


@pytest.fixture
def version(spark, tmp_path):
    def read_rows(version_number):
        records_df = read_version(
            spark, f"{tmp_path}/it's a catalog/matches:v{version_number}"
        )
        return sorted(
            collect_tuples(
                records_df.select(
                    "match_id", "split", "avg_rank_tier", "source_file", "added_in"
                )
            )
        )

    return read_rows


def test_publish_appends_first_record_per_new_match_without_rewriting_files(
    spark, run, version, tmp_path
):
    assert run(at(10), buckets=3)["added"] == {"train": 0, "val": 1, "test": 0}
    v0_files = snapshot(tmp_path, "*.parquet")
    # Backdate a file to before the previous cutoff to detect whether older files are reprocessed.
    write_parquet(
        tmp_path / "store.parquet" / "1.parquet",
        "stored_files",
        [stored_file("7.json", [record(7)], 9)],
    )
    manifest = run(None)
    assert (manifest["dataset_ref"], manifest["buckets"], manifest["read_to"]) == (
        "matches:v1",
        3,
        at(10).isoformat(),
    )
    assert (version(0), version(1)) == (
        EXPECTED_V0,
        EXPECTED_V1,
    ) and v0_files.items() < snapshot(tmp_path).items()

    dataset_ref = f"{tmp_path}/it's a catalog/matches:v1"
    assert sorted(
        collect_tuples(read_examples(spark, dataset_ref).select("split", "match_id"))
    ) == [("train", 9), ("val", 850)]
    assert json.loads(
        read_lines(spark, dataset_ref, ["val"]).first()["line_text"]
    ) == record(850, note={"a": [1]})
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("pickwise")
    ]


def test_publish_is_idempotent_across_reruns_and_interruptions(
    run, version, monkeypatch
):
    v0_manifest = run(at(10))
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(PublishedDataset, "record", stop)
        run(None)
    with pytest.raises(FileNotFoundError):
        version(1)
    v1_manifest = run(None)
    assert (run(None), run(at(10).replace(tzinfo=dt.timezone.utc))) == (
        v1_manifest,
        v0_manifest,
    ) and version(1) == EXPECTED_V1
    with pytest.raises(ValueError, match="already holds"):
        run(at(5))
    with pytest.raises(ValueError, match="other rules"):
        run(None, minimum_rank=30)


def test_empty_version_is_allowed_and_future_cutoff_skips_no_files(
    run, version, tmp_path
):
    run(at(-1))
    run(dt.datetime.max)
    write_parquet(
        tmp_path / "store.parquet" / "1.parquet",
        "stored_files",
        [stored_file("7.json", [record(7)], 30)],
    )
    assert run(dt.datetime.max)["dataset_ref"] == "matches:v2"
    assert [len(version(version_number)) for version_number in range(3)] == [0, 3, 4]


def test_filter_unpublished_returns_new_ids_without_shuffling_published_table(
    spark, tmp_path
):
    rng = random.Random(1)
    published_ids, candidate_ids = (
        {rng.randrange(-500, 500) for _ in range(400)} for _ in range(2)
    )
    files = [
        stored_file(f"{i}.json", list(map(record, sorted(published_ids)[i::2])), i)
        for i in (0, 1)
    ]
    write_parquet(tmp_path / "store.parquet", "stored_files", files)
    for cutoff in (at(1), None):
        publish(
            spark, tmp_path / "store.parquet", tmp_path, "matches", cutoff, buckets=5
        )

    with PublishedDataset(spark, tmp_path, "matches").bucketed(5) as table:
        unpublished_df = filter_unpublished(
            spark.createDataFrame(sorted(zip(candidate_ids)), "match_id bigint"),
            spark.table(table),
            5,
        )
        plan_nodes = collect_plan_nodes(unpublished_df)
        assert sorted(collect_tuples(unpublished_df)) == sorted(
            zip(candidate_ids - published_ids)
        )
    exchange_inputs = [
        node[0]
        for name, _, descendants in plan_nodes
        if "Exchange" in name
        for node in descendants
    ]
    assert exchange_inputs and not any(
        name.startswith("Scan parquet") for name in exchange_inputs
    )
    assert any(name.startswith("Scan parquet") for name, _, _ in plan_nodes)
