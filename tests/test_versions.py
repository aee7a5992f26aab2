import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from pickwise.queries import training
from pickwise.sources import versions
from pickwise.sources.folders import Folder
from pickwise.sources.registry import ModelRegistry
from tests.helpers import collect_dicts, read_table_rows
from tests.test_requests import ReferenceScorer


def test_concurrent_claims_get_consecutive_versions(spark, tmp_path):
    folder = Folder.at(spark, tmp_path)
    with ThreadPoolExecutor(6) as pool:
        claimed_versions = list(
            pool.map(
                lambda job_id: versions.claim_version(folder, f"job{job_id}", 4),
                range(24),
            )
        )
    assert sorted(claimed_versions) == list(range(5, 29))
    assert versions.claim_version(folder, "job3", 28) == claimed_versions[3]


def test_stale_claim_is_skipped_and_stays_reserved_for_owner(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "PATIENCE_SECONDS", 0.3)
    (tmp_path / "1.stopped.claim").touch()
    assert [
        versions.claim_version(Folder.at(spark, tmp_path), owner, 0)
        for owner in ("next", "stopped")
    ] == [2, 1]


def test_publish_increments_highest_numeric_version_per_model_name(
    spark, tiny_dir, tmp_path
):
    registry = ModelRegistry(spark, tmp_path)
    network = ModelRegistry(spark, tiny_dir).load("model:v2")
    run_metadata = {
        "run_id": 1,
        "epoch_no": 3,
        "val_loss": 0.6,
        "config_json": json.dumps({}),
    }
    assert registry.publish("other", network, run_metadata) == "other:v1"
    for model_ref in ("model:v9", "model:v10", "model:v99x", "a-model:v50"):
        registry.export(model_ref, network)
    assert [registry.publish("model", network, run_metadata) for _ in range(2)] == [
        "model:v11"
    ] * 2
    assert {"model_ref": "model:v11", **run_metadata} in read_table_rows(
        tmp_path, "model_versions"
    )


def test_published_checkpoints_are_loaded_and_served_by_version(spark, tiny_dir):
    rows_by_ref = {
        row.pop("model_ref"): row
        for row in collect_dicts(training.publish_model_versions(spark, tiny_dir))
    }
    assert [rows_by_ref[f"model:v{version}"]["seed"] for version in range(1, 11)] == [
        None
    ] * 4 + [1] * 3 + [2] * 3
    published = [row for row in rows_by_ref.values() if row["seed"]]
    assert (
        len({(row["seed"], row["epoch_no"]) for row in published})
        == 6
        == len(rows_by_ref) - 4
    )
    assert all(
        row["logged_loss"] == pytest.approx(row["val_loss"], abs=1e-9)
        for row in published
    )

    scorer = ReferenceScorer(tiny_dir)
    scorer.networks = rows_by_ref
    valid_request_refs = [
        request["model_ref"]
        for request in scorer.requests.values()
        if scorer.status(request) == "ok"
    ]
    assert all(
        row["answered"] == valid_request_refs.count(model_ref)
        for model_ref, row in rows_by_ref.items()
    )
