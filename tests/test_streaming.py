"""Compare each streaming job with its batch equivalent under out-of-order input, restarts and mid-batch failures."""

import itertools
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from pickwise.functions.times import epoch_seconds_to_date
from pickwise.operators.heroes import team_results
from pickwise.queries import inputs
from pickwise.queries.requests import score_named_drafts
from pickwise.sources.folders import Folder
from pickwise.sources.registry import ModelRegistry
from pickwise.sources.tables import (
    read_table,
    watch_feed_with_merged_schema,
    watch_table,
)
from pickwise.streaming import feed, requests, runs, store
from tests import by_hand
from tests.helpers import (
    Stop,
    assert_same_rows,
    at,
    make_df,
    count_rows_on_disk,
    served,
    read_table_rows,
    collect_tuples,
    write_parquet,
)


class StreamHarness:
    """Write a table's rows to a landing directory and run a streaming job that reads from it."""

    def __init__(self, spark, base_dir, table, job):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.table = table
        self.job = job
        self.output = str(base_dir / "output")
        self.file_numbers = itertools.count()

    def deliver(self, rows):
        write_parquet(
            self.folder / f"{next(self.file_numbers)}.parquet", self.table, rows
        )

    def run(self):
        query = self.job(
            watch_table(self.spark, self.folder, self.table, files_per_chunk=1),
            self.output,
        )
        query.awaitTermination()
        return query.lastProgress

    def run_until_commit(self, num_commits):
        """Run the job and fail right after ``num_commits`` table commits, before the micro-batch is checkpointed.

        If ``num_commits`` is 0, fail after the first change is written but before it is committed.
        """
        commit = Folder.write_json
        commit_counter = itertools.count(1)

        def commit_then_fail(*args):
            if num_commits:
                commit(*args)
            if next(commit_counter) >= num_commits:
                raise Stop

        with pytest.MonkeyPatch.context() as patched, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patched.setattr(Folder, "write_json", commit_then_fail)
            self.run()

    def replay(self, data_dir, stops=()):
        """Replay all rows in three micro-batches. Later batches fail once after the commit counts in ``stops``."""
        rows = read_table_rows(data_dir, self.table)
        random.Random(3).shuffle(rows)
        for batch_no, num_commits in itertools.zip_longest(range(3), [None, *stops]):
            self.deliver(rows[batch_no::3])
            if num_commits is not None:
                self.run_until_commit(num_commits)
            self.run()
        self.run()


def test_ingest_deduplicates_matches_to_latest_version(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "match_feed", feed.ingest)
    harness.replay(awkward_dir, stops=[0, 1])
    assert_same_rows(
        collect_tuples(feed.match_table(spark, harness.output).read()),
        collect_tuples(inputs.matches(spark, awkward_dir)),
    )


def test_daily_hero_counts_use_only_latest_versions(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "match_feed", feed.count_hero_days)
    harness.replay(awkward_dir, stops=[0, 1])
    expected_df = (
        team_results(
            inputs.load_labelled_drafts(spark, awkward_dir).where(
                "start_time IS NOT NULL"
            )
        )
        .select(
            epoch_seconds_to_date(col("start_time")).alias("day"),
            explode("heroes").alias("hero_id"),
            "won",
        )
        .groupBy("day", "hero_id")
        .agg(count("*"), count_if("won"))
    )
    assert_same_rows(
        collect_tuples(feed.hero_day_table(spark, harness.output).read()),
        collect_tuples(expected_df),
    )


def test_revision_retracts_all_hero_counts_for_match(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "match_feed", feed.count_hero_days)
    for version, expected_count in [
        (served(1, 1), 10),
        (served(1, 2, dire_team="6,7"), 0),
        (served(1, 0), 0),
    ]:
        harness.deliver([version])
        harness.run()
        assert (
            feed.hero_day_table(spark, harness.output).read().count() == expected_count
        )


def test_hero_counts_keep_initial_block_size_after_restart(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "match_feed", feed.count_hero_days)
    harness.deliver([served(i * 20_000, 1) for i in range(1, 101)])
    assert harness.run()["stateOperators"][-1]["numRowsTotal"] == 8
    harness.job = partial(feed.count_hero_days, block_bits=3)
    harness.deliver([served(20_000, 2, dire_team="6,7")])
    harness.run()
    assert (
        collect_tuples(
            feed.hero_day_table(spark, harness.output).read().select("picks")
        )
        == [(99,)] * 10
    )


def test_run_verdict_is_deleted_when_its_only_val_loss_is_retracted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "run_metrics", runs.track_verdicts)
    harness.deliver(
        [
            {"run_id": run_id, "epoch_no": 1, "val_loss": 0.5, "logged_at": at(0)}
            for run_id in (1, 2)
        ]
    )
    harness.run()
    harness.deliver(
        [{"run_id": 1, "epoch_no": 1, "val_loss": None, "logged_at": at(1)}]
    )
    harness.run()
    assert collect_tuples(runs.verdict_table(spark, harness.output).read()) == [
        (2, 1, 1, "none", None)
    ]


def test_each_request_is_answered_or_rejected_exactly_once(
    spark, awkward_dir, tmp_path
):
    heroes_df = read_table(spark, awkward_dir, "heroes")
    registry = ModelRegistry(spark, awkward_dir)

    def start_scoring(requests_df, output):
        return requests.answer_requests(requests_df, heroes_df, registry, output)

    harness = StreamHarness(spark, tmp_path, "draft_requests", start_scoring)
    harness.replay(awkward_dir, stops=[1, 2])
    expected_df = score_named_drafts(spark, awkward_dir)
    for get_table, status_filter, column in [
        (requests.answer_table, "status = 'ok'", "win_probability"),
        (requests.reject_table, "status <> 'ok'", "status"),
    ]:
        actual_df = get_table(spark, harness.output).read().select("request_id", column)
        assert_same_rows(
            collect_tuples(actual_df),
            collect_tuples(
                expected_df.where(status_filter).select("request_id", column)
            ),
        )


def test_model_exported_mid_stream_scores_next_batch_and_retracts_rejections(
    spark, tiny_dir, tmp_path
):
    heroes_df = read_table(spark, tiny_dir, "heroes")
    registry = ModelRegistry(spark, tmp_path / "models")
    network = ModelRegistry(spark, tiny_dir).load("model:v2")
    registry.export("old", network)
    hero_names = [
        hero["localized_name"]
        for hero in read_table_rows(tiny_dir, "heroes")
        if hero["hero_id"] < 139
    ][:10]
    harness = StreamHarness(spark, tmp_path, "draft_requests", None)
    harness.folder.mkdir()
    requests_df = watch_table(spark, harness.folder, "draft_requests")
    query = requests.answer_requests(
        requests_df, heroes_df, registry, harness.output, "100 milliseconds"
    )

    def process_requests(*batch):
        rows = [
            {"request_id": request_id, "model_ref": ref, "hero_names": hero_names}
            for request_id, ref in batch
        ]
        write_parquet(tmp_path / "next.parquet", "draft_requests", rows)
        (tmp_path / "next.parquet").rename(
            harness.folder / f"{next(harness.file_numbers)}.parquet"
        )
        query.processAllAvailable()
        query.processAllAvailable()
        output_dfs = (
            get_table(spark, harness.output).read()
            for get_table in (requests.answer_table, requests.reject_table)
        )
        return [sorted(row[0] for row in collect_tuples(df)) for df in output_dfs]

    try:
        assert process_requests((1, "old"), (2, "new"), (3, "new")) == [[1], [2, 3]]
        registry.export("new", network)
        assert process_requests((1, "old"), (2, "new"), (4, "new")) == [[1, 2, 4], [3]]
    finally:
        query.stop()


def test_ingest_writes_one_row_per_revision_and_skips_duplicates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "match_feed", feed.ingest)
    revisions = [
        served(match_id, 5, avg_rank_tier=11) for match_id in range(0, 1024, 256)
    ]
    for rows, expected_count in [
        ([served(match_id) for match_id in range(1024)], 1024),
        (revisions, 1028),
        (revisions, 1028),
    ]:
        harness.deliver(rows)
        (state,) = harness.run().stateOperators
        assert (
            count_rows_on_disk(f"{harness.output}/matches")
            == state.numRowsTotal
            == expected_count
        )
    rank_counts_df = (
        feed.match_table(spark, harness.output).read().groupBy("avg_rank_tier").count()
    )
    assert sorted(collect_tuples(rank_counts_df)) == [(11, 4), (70, 1020)]


def test_short_retention_bounds_state_without_changing_results(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "match_feed", partial(feed.ingest, memory="1 millisecond")
    )
    first_batch = [served(match_id, 5) for match_id in range(50)]
    for rows in (
        first_batch,
        [served(1, 9, avg_rank_tier=11)],
        [served(50, -(10**6))],
        [first_batch[1], served(2, 0, duration=1)],
    ):
        harness.deliver(rows)
        (state,) = harness.run().stateOperators
    assert state.numRowsTotal < 5 and state.numRowsDroppedByWatermark == 0
    match_counts_df = (
        feed.match_table(spark, harness.output)
        .read()
        .groupBy("avg_rank_tier", "duration")
        .count()
    )
    assert sorted(collect_tuples(match_counts_df)) == [(11, None, 1), (70, None, 50)]


def test_duplicates_are_dropped_before_stateful_operator(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "match_feed", feed.ingest)
    harness.deliver([served(7)] * 5000 + [served(8)])
    progress = harness.run()
    assert (
        progress.numInputRows,
        progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"],
    ) == (5001, 0)


def test_schema_evolution_preserves_new_columns_after_restart(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output = str(tmp_path / "output")
    new_columns = {"league": lit("made up"), "gold.lead": array(lit(2**62))}
    for match_ids, minutes, columns in [((1, 2), 0, {}), ((2, 3), 1, new_columns)]:
        batch_df = make_df(
            spark, "match_feed", [served(match_id, minutes) for match_id in match_ids]
        ).withColumns(columns)
        batch_df.write.mode("append").parquet(landing_dir)
        feed.ingest(
            watch_feed_with_merged_schema(spark, landing_dir), output
        ).awaitTermination()
    matches_df = (
        feed.match_table(spark, output)
        .read()
        .select("match_id", "league", "`gold.lead`")
    )
    assert sorted(collect_tuples(matches_df)) == [
        (1, None, None),
        (2, "made up", [2**62]),
        (3, "made up", [2**62]),
    ]


def test_preserves_raw_records_and_counts_versions_once_across_failures_and_compaction(
    spark, awkward_dir, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "dataset_lines", feed.ingest_records)
    harness.replay(awkward_dir, stops=[0, 1])
    table = feed.record_table(spark, harness.output)
    lines = read_table_rows(awkward_dir, "dataset_lines")
    table.compact()
    latest_line = {
        "file_name": "z",
        "line_no": 1,
        "line_text": f'{{"match_id": 77, "late": [0.{"1" * 60}], "é": null}}',
    }
    harness.deliver([*lines[::2], latest_line])
    harness.run()

    expected = {}
    for file_name, line_no, text in sorted(
        tuple(line.values()) for line in [*lines, latest_line]
    ):
        if match := by_hand.read_record(element := by_hand.parse_json(text)):
            version_count = expected.get(match["match_id"], [0])[0] + 1
            expected[match["match_id"]] = (
                version_count,
                file_name,
                line_no,
                sorted(element),
                text,
            )
    assert_same_rows(
        collect_tuples(table.read()),
        [(match_id, *rest) for match_id, rest in expected.items()],
    )
