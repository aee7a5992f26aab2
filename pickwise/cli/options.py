"""Command-line options shared across jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from pickwise.model.settings import CONFIG_KEYS, RunSettings, EarlyStopping
from pickwise.sources.tables import read_feed_with_merged_schema

Options = argparse.Namespace
CommandAdder = Callable[..., argparse.ArgumentParser]

_PATH_OPTION_HELP = {
    "feed": "Parquet table of the match feed",
    "store": "folder of batch files",
    "input": "batch files: a folder, a pattern such as 'matches/85*.json', or a packed .parquet table",
    "dataset": "a compaction's output, a folder of JSON-lines files, or a .parquet table of their lines",
    "models": "folder of saved models, checkpoints and run logs",
    "heroes": "the hero list, as a Parquet table or as the service's .json answer",
    "output": "folder to write to",
    "table": "folder of the table",
    "catalog": "folder of the manifest table and of published datasets",
    "patches": "Parquet table of the game patches",
    "index": "folder for the id bounds of the store's files",
    "tables": "folder that holds the tables, each as <name>.parquet",
    "landing": "folder in which new files arrive",
}


def make_command_adder(parser: argparse.ArgumentParser) -> CommandAdder:
    """Return a function that registers a job as a subcommand, with required path options and its docstring as help."""
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *path_options: str, returns_df: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        sub.set_defaults(job=job)
        for option in path_options:
            sub.add_argument(
                f"--{option}", required=True, help=_PATH_OPTION_HELP[option]
            )
        if returns_df:
            sub.add_argument(
                "--save-to",
                help="write the result as a new Parquet table instead of printing it",
            )
            sub.add_argument(
                "--show",
                type=int,
                default=20,
                help="rows to print (default: %(default)s)",
            )
        return sub

    return add_command


def add_dataclass_options(
    parser: argparse.ArgumentParser, defaults: RunSettings | EarlyStopping
) -> None:
    """Add one option per dataclass field, inferring its type from the default. Logged config keys work as aliases."""
    for name, default in asdict(defaults).items():
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = (
                {"type": int, "nargs": "+"}
                if isinstance(default, tuple)
                else {"type": type(default)}
            )
        flags = [name.replace("_", "-")] + (
            [CONFIG_KEYS[name].key] if name in CONFIG_KEYS else []
        )
        parser.add_argument(
            *(f"--{flag}" for flag in flags),
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def dataclass_from_options(options: Options, settings_cls: type):
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def read_feed(spark: SparkSession, options: Options) -> DataFrame:
    return read_feed_with_merged_schema(spark, options.feed)
