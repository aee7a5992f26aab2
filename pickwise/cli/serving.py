"""CLI jobs for draft scoring, streaming and reporting."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pickwise.cli.options import CommandAdder, Options, read_feed
from pickwise.game import NUM_HEROES, TEAM_SIZE
from pickwise.operators import matches, onnx_scoring, requests, scoring
from pickwise.plans import portable
from pickwise.queries.catalog import get_reports
from pickwise.schemas import TABLES
from pickwise.session import create_local_df
from pickwise.sources.heroes import read_heroes
from pickwise.sources.registry import ModelRegistry
from pickwise.sources.store import watch_files
from pickwise.sources.tables import watch_feed_with_merged_schema, watch_table
from pickwise.streaming.feed import count_hero_days, ingest, ingest_records
from pickwise.streaming.requests import answer_requests
from pickwise.streaming.runs import track_verdicts
from pickwise.streaming.store import compact_files, mirror_files, track_totals


def add_commands(add_command: CommandAdder) -> None:
    sub = add_command("score-draft", _score_draft, "models", "heroes", returns_df=True)
    sub.add_argument("model_ref")
    sub.add_argument("--radiant", nargs=TEAM_SIZE, required=True, metavar="HERO")
    sub.add_argument("--dire", nargs=TEAM_SIZE, required=True, metavar="HERO")
    add_command(
        "score-matches", _score_matches, "models", "feed", returns_df=True
    ).add_argument("model_ref")
    sub = add_command("score-onnx", _score_onnx, "feed", returns_df=True)
    sub.add_argument("model_file")
    sub.add_argument(
        "--odds-output",
        default=onnx_scoring.PROBABILITY_OUTPUT,
        help="default: %(default)s",
    )
    sub.add_argument(
        "--num-heroes",
        type=int,
        default=NUM_HEROES,
        help="ids that the model knows, from 0",
    )
    add_command("export-onnx", _export_onnx, "models", "output", returns_df=True)

    sub = add_command("stream", _stream, "landing", "output")
    sub.add_argument(
        "kind",
        choices=[
            "matches",
            "records",
            "hero-days",
            "boundaries",
            "dataset",
            "mirror",
            "verdicts",
        ],
    )
    for stream_parser in (
        sub,
        add_command(
            "stream-requests", _stream_requests, "landing", "output", "models", "heroes"
        ),
    ):
        stream_parser.add_argument(
            "--interval",
            help="such as '1 minute'; without it the job ends when it has caught up",
        )
        stream_parser.add_argument(
            "--files-per-chunk",
            type=int,
            help="Parquet files; a store folder has no such limit",
        )

    sub = add_command("report", _report, "tables", returns_df=True)
    sub.add_argument(
        "name", choices=get_reports(), metavar="NAME", help="one of the reports below"
    )
    sub.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(report)}"
        for name, report in get_reports().items()
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter


def _score_draft(spark: SparkSession, options: Options) -> DataFrame:
    """Predict the win probability of one draft, given its hero names."""
    request = {
        "request_id": 1,
        "model_ref": options.model_ref,
        "hero_names": options.radiant + options.dire,
    }
    request_df = create_local_df(spark, [request], TABLES["draft_requests"])
    models = ModelRegistry(spark, options.models).shelf(request_df)
    resolved_df = requests.resolve(
        request_df, read_heroes(spark, options.heroes), models
    )
    return requests.score(resolved_df, models).select(
        "hero_names", "status", "win_probability"
    )


def _score_matches(spark: SparkSession, options: Options) -> DataFrame:
    """Predict the win probability of every match in the feed."""
    network = ModelRegistry(spark, options.models).load(options.model_ref)
    return scoring.compute_match_scores(
        matches.current_matches(read_feed(spark, options)), network
    )


def _score_onnx(spark: SparkSession, options: Options) -> DataFrame:
    """Predict the win probability of every match in the feed with an ONNX model."""
    drafts_df = matches.with_draft(matches.current_matches(read_feed(spark, options)))
    scored_df = onnx_scoring.with_onnx_probability(
        drafts_df, options.model_file, options.odds_output, options.num_heroes
    )
    return scored_df.select("match_id", "win_probability")


def _export_onnx(spark: SparkSession, options: Options) -> DataFrame:
    """Export every saved network to ONNX for use in other runtimes."""
    return portable.export_all(ModelRegistry(spark, options.models), options.output)


def _stream(spark: SparkSession, options: Options) -> StreamingQuery:
    """Update a table incrementally as feed rows, JSON lines, batch files or run metrics arrive."""
    job, source_table = {
        "matches": (ingest, "match_feed"),
        "records": (ingest_records, "dataset_lines"),
        "hero-days": (count_hero_days, "match_feed"),
        "boundaries": (track_totals, None),
        "dataset": (compact_files, None),
        "mirror": (mirror_files, None),
        "verdicts": (track_verdicts, "run_metrics"),
    }[options.kind]
    if job is ingest:
        source_stream = watch_feed_with_merged_schema(
            spark, options.landing, options.files_per_chunk
        )
    elif source_table:
        source_stream = watch_table(
            spark, options.landing, source_table, options.files_per_chunk
        )
    else:
        source_stream = watch_files(
            spark, options.landing, options.output, options.files_per_chunk
        )
    return job(source_stream, options.output, options.interval)


def _stream_requests(spark: SparkSession, options: Options) -> StreamingQuery:
    """Score a stream of draft requests, processing each request once."""
    request_stream = watch_table(
        spark, options.landing, "draft_requests", options.files_per_chunk
    )
    heroes = read_heroes(spark, options.heroes)
    registry = ModelRegistry(spark, options.models)
    return answer_requests(
        request_stream, heroes, registry, options.output, options.interval
    )


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Run a built-in report."""
    return get_reports()[options.name](spark, options.tables)
