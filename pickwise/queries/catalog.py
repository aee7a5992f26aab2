"""Look up report functions by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pickwise.queries import (
    drafts,
    feed,
    heroes,
    predictions,
    requests,
    runs,
    scoring,
    store,
    training,
)


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return get_public_functions(
        feed, store, drafts, heroes, scoring, requests, predictions, runs, training
    )


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
