"""Tests for physical plan properties and session handling that results on small datasets would not reveal."""

import re

import pytest

from pickwise.operators import records
from pickwise.queries import drafts, feed, runs, store
from pickwise.queries.requests import score_named_drafts
from pickwise.session import materialize, new_scratch_path
from pickwise.sources.folders import Folder
from pickwise.sources.tables import read_table


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    def explain(report):
        report(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_deduplicates_before_shuffle_and_prunes_unused_columns(plan):
    plan_text = plan(feed.filter_date_range)
    operators = parse_operators(plan_text)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert (
        "ReadSchema: struct<match_id:bigint,start_time:bigint,fetched_at:timestamp_ntz>"
        in plan_text
    )


def test_cursor_predicate_is_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: .*LessThan\(match_id,\d+\)", plan(feed.keyset_page)
    )


@pytest.mark.parametrize(
    "report",
    [feed.label_patches, drafts.draft_anomalies, drafts.draft_edges],
)
def test_per_match_transforms_add_no_shuffle_or_nested_loop_join(plan, report):
    operators = parse_operators(plan(report))
    assert operators.count("Exchange") == 1
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )


def test_json_is_parsed_once_even_when_full_records_are_retained(plan):
    def read_full_records(spark, data_dir):
        return records.whole_records(read_table(spark, data_dir, "stored_files"))

    for report in (
        store.uncollected_matches,
        runs.resolve_run_configs,
        read_full_records,
    ):
        plan_text = plan(report)
        assert (
            plan_text.count("parseJson") == 1
            and "from_json" not in plan_text
            and "BatchEvalPython" not in plan_text
        )


def test_score_named_drafts_uses_one_udf_pass_and_one_shuffle(plan):
    operators = parse_operators(plan(score_named_drafts))
    assert (operators.count("ArrowEvalPython"), operators.count("Exchange")) == (1, 1)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        path.startswith(Folder.at(spark, checkpoint_dir).uri)
        for path in materialized_df.inputFiles()
    )
    assert new_scratch_path(spark, "same") != new_scratch_path(spark, "same")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "anything")
