"""Control when expensive column expressions are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark inlines a regular column's expression into every filter that references it, which could parse the same string
    several times. A single-row generator gives the same result and blocks predicate pushdown on its output.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
