"""Reader for the hero lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.sources.tables import read_with_schema

_API_SCHEMA = "id bigint, name string, localized_name string, primary_attr string, roles array<string>"


def read_heroes(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``heroes`` table from Parquet or from a ``.json`` file holding the array returned by the match API."""
    if not str(path).endswith(".json"):
        return read_with_schema(spark, path, "heroes")
    raw_df = spark.read.json(str(path), _API_SCHEMA, multiLine=True, mode="FAILFAST")
    return raw_df.withColumnsRenamed(
        {"id": "hero_id", "name": "hero_name", "roles": "hero_roles"}
    )
