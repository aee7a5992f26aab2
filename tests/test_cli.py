import json

import pytest

from pickwise.cli import main
from pickwise.streaming.feed import match_table
from pickwise.streaming.requests import answer_table
from tests.helpers import record, served, stored_file, read_table_rows, write_tables

FAST_TRAINING_ARGS = (
    "--embedding-size 8 --graph-layers 8 8 --model.layers 4 --max-epochs 2"
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command, *extra_args):
        main([*command.split(), *extra_args], spark)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_feed_ingestion_to_draft_scoring(run, tiny_dir, tmp_path):
    feed_arg = f"--feed {tiny_dir}/match_feed.parquet"
    store = tmp_path / "store"
    models_arg = f"--models {tmp_path}/models"
    n_matches = len(
        {row["match_id"] for row in read_table_rows(tiny_dir, "match_feed")}
    )

    collected = json.loads(
        run(f"collect {feed_arg} --store {store} --limit 500 --batch-size 300")
    )
    assert (
        collected["matches"] == 600
        and collected["skipped"]["latest"] < collected["earliest"]
    )
    assert (
        json.loads(run(f"backfill {feed_arg} --store {store}"))["matches"]
        == n_matches - 1
    )
    assert (
        json.loads(run(f"repack --input {store} --store {tmp_path}/tidy"))["matches"]
        == n_matches
    )
    manifest = json.loads(
        run(
            f"compact --input {tmp_path}/tidy/*.json --output {tmp_path}/data --minimum-rank 30"
        )
    )
    assert manifest["counts"]["val"] > 0
    assert "train" in run(
        f"register --dataset {tmp_path}/data --catalog {tmp_path}/catalog"
    )

    trained = json.loads(
        run(
            f"train --dataset {tmp_path}/data {models_arg} {FAST_TRAINING_ARGS} --no-opponent-connections"
        )
    )
    finetune_command = f"finetune {feed_arg} {models_arg} --model-ref {trained['model_refs'][0]} --max-epochs 2 --publish-as tuned"
    tuned = json.loads(run(finetune_command))
    assert tuned["model_refs"] == ["tuned:v2", "tuned:v1"]
    names = [
        hero["localized_name"]
        for hero in read_table_rows(tiny_dir, "heroes")
        if hero["hero_id"] < 139
    ]
    draft_args = ["--radiant", *names[:5], "--dire", *names[5:10]]
    assert "|ok" in run(
        f"score-draft {tuned['model_refs'][0]} {models_arg} --heroes {tiny_dir}/heroes.parquet",
        *draft_args,
    )

    run(
        f"score-matches {tuned['model_refs'][0]} {models_arg} {feed_arg} --save-to {tmp_path}/scores.parquet"
    )
    assert len(read_table_rows(tmp_path, "scores")) == n_matches
    assert str(trained["run_id"]) in run(
        f"report best_checkpoints --tables {tmp_path}/models"
    )


def test_fetch_paginates_through_new_matches(run, tmp_path):
    def write_pages(latest_id):
        """Mock a paginated API with one file of up to three matches per cursor."""
        for cursor in ["", *range(1, latest_id + 2)]:
            ids = range((cursor or latest_id + 1) - 1, 0, -1)[:3]
            (tmp_path / f"below-{cursor}.json").write_text(
                json.dumps([record(match_id) for match_id in ids])
            )

    fetch_command = f"fetch --url file://{tmp_path}/below-{{cursor}}.json --store {tmp_path}/store --stop-id 4 --tasks 2"
    for latest_id, n_matches in [(20, 16), (25, 5), (25, 0)]:
        write_pages(latest_id)
        assert json.loads(run(fetch_command)) == {
            "matches": n_matches,
            "earliest": 5,
            "latest": latest_id,
        }


def test_store_maintenance(run, tiny_dir, tmp_path):
    feed_arg = f"--feed {tiny_dir}/match_feed.parquet"
    input_arg = f"--input {tiny_dir}/stored_files.parquet"
    state = json.loads(run(f"repack {input_arg} --store {tmp_path}/store"))
    assert str(state["latest"]) in run(f"repair-state --store {tmp_path}/store")
    assert (
        json.loads(run(f"fill-holes {feed_arg} --store {tmp_path}/store"))["matches"]
        > 0
    )
    assert "record_json" in run(f"convert {input_arg}")
    assert "reason" in run(f"quarantine {input_arg}")
    assert (
        json.loads(run(f"merge {feed_arg} {input_arg} --table {tmp_path}/table"))[
            "inserted"
        ]
        > 0
    )
    match_id = read_table_rows(tiny_dir, "match_feed")[0]["match_id"]
    assert str(match_id) in run(f"lookup {feed_arg} {match_id}")


def test_starts_and_resumes_sweep(run, tiny_dir, tmp_path):
    path_args = f"--dataset {tiny_dir}/dataset_lines.parquet --models {tmp_path}"
    grid = '{"embedding_size": [4, 8]}'
    sweep = json.loads(
        run(f"sweep-start {path_args} --method grid --max-epochs 2 --grid", grid)
    )
    assert sweep["trials"] == []
    run(
        f"sweep-continue {sweep['sweep_id']} 5 --models {tmp_path} --save-to {tmp_path}/trials.parquet"
    )
    assert sorted(
        trial["embedding_size"] for trial in read_table_rows(tmp_path, "trials")
    ) == [4, 8]
    assert "true" in run(f"train-linear {path_args} --weight-decay 0.1 0.01")


def test_refresh(run, tiny_dir, tmp_path):
    assert "win_probability" in run(
        f"refresh --feed {tiny_dir}/match_feed.parquet --output {tmp_path} {FAST_TRAINING_ARGS}"
    )


def test_streams_ingest_files_from_landing_directory(spark, run, tiny_dir, tmp_path):
    for table in ("match_feed", "draft_requests"):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").write.parquet(
            f"{tmp_path}/{table}"
        )
    run(f"stream matches --landing {tmp_path}/match_feed --output {tmp_path}/matches")
    serving_args = f"--models {tiny_dir} --heroes {tiny_dir}/heroes.parquet"
    run(
        f"stream-requests --landing {tmp_path}/draft_requests --output {tmp_path}/answers {serving_args}"
    )
    assert match_table(spark, f"{tmp_path}/matches").read().count() > 0
    assert answer_table(spark, f"{tmp_path}/answers").read().count() > 0


def test_writes_maintains_and_reads_match_tables(run, tmp_path):
    files = [
        stored_file("9.json", [record(9), record(8)]),
        stored_file("7.json", json.dumps([record(7)] * 2)[:-9]),
    ]
    patch = {"patch_name": "all", "start_date": None, "end_date": None}
    lake = write_tables(
        tmp_path,
        {"match_feed": [served(9)], "stored_files": files, "game_patches": [patch]},
    )
    feed_path = f"{lake}/match_feed.parquet"
    stored_files_path = f"{lake}/stored_files.parquet"

    published = json.loads(
        run(
            f"publish --input {stored_files_path} --catalog {lake}/catalog matches --cutoff 2024-01-01"
        )
    )
    assert (published["dataset_ref"], published["added"]["train"]) == ("matches:v0", 2)
    assert json.loads(run(f"load-days --feed {feed_path} --table {lake}/days")) == {
        "replaced": ["2022-12-25"]
    }
    assert "2022-12-25" in run(
        f"read-patch --table {lake}/days --patches {lake}/game_patches.parquet all"
    )
    assert "recovered" in run(
        f"salvage --input {stored_files_path} --output {lake}/salvaged"
    )
    assert "failed" in run(
        f"salvage --input {stored_files_path} --output {lake}/strict --splitter json:loads"
    )
    run(f"add-sightings --table {lake}/seen store {stored_files_path}")
    assert (
        len(
            json.loads(run(f"compact-table --output {lake}/seen sightings"))[
                "superseded"
            ]
        )
        == 1
    )
    assert "9.json" in run(f"trace --table {lake}/seen --match-id 8")
