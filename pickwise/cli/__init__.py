"""Command-line interface: ``python -m pickwise <job> --help``. Each job is a thin wrapper around the library."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pickwise.cli import serving, store, tables, training
from pickwise.cli.options import make_command_adder
from pickwise.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pickwise").setLevel(logging.INFO)
    result = options.job(spark or build_session(), options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(options.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pickwise", description="Collect, clean and model hero drafts with Spark."
    )
    add_command = make_command_adder(parser)
    for module in (store, tables, training, serving):
        module.add_commands(add_command)
    return parser
