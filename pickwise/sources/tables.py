"""Parquet tables with known schemas, each stored as ``<folder>/<table>.parquet`` (one file or a folder of files)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pickwise.schemas import TABLES
from pickwise.session import to_arrow_table
from pickwise.sources.folders import Folder


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def is_table(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of ``table``, so no file is opened for schema inference."""
    return spark.read.schema(TABLES[table]).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_feed_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read the match feed with its declared columns plus any extra columns found in its files."""
    base_schema = StructType.fromDDL(TABLES["match_feed"])
    inferred_schema = spark.read.parquet(str(path), mergeSchema=True).schema
    extra_fields = [
        field
        for field in inferred_schema
        if field.name.lower() not in base_schema.names
    ]
    return spark.read.schema(StructType([*base_schema, *extra_fields])).parquet(
        str(path)
    )


def watch_table(
    spark: SparkSession, path: str, table: str, files_per_chunk: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under ``path``, with the schema of ``table``."""
    return _read_parquet_stream(spark, path, TABLES[table], files_per_chunk)


def watch_feed_with_merged_schema(
    spark: SparkSession, path: str, files_per_chunk: int | None = None
) -> DataFrame:
    """Stream the match feed with the merged schema of its existing files.

    Columns added later are only read after a restart. Serve the feed as JSON if no field may be lost.
    """
    feed_df = read_with_schema(spark, path, "match_feed")
    return _read_parquet_stream(
        spark,
        path,
        (
            feed_df if feed_df.isEmpty() else read_feed_with_merged_schema(spark, path)
        ).schema,
        files_per_chunk,
    )


def overwrite_owner_rows(
    folder: Folder, table: str, owner: str, rows: Iterable[dict]
) -> None:
    """Atomically overwrite the few rows that belong to ``owner`` (a run or model), stored as one file in the table."""
    owner_hash = hashlib.sha256(owner.encode()).hexdigest()[:32]
    Folder(table_path(folder.uri, table)).write_parquet(
        f"{owner_hash}.parquet", to_arrow_table(rows, TABLES[table])
    )


def _read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_chunk: int | None,
) -> DataFrame:
    options = {"maxFilesPerTrigger": files_per_chunk} if files_per_chunk else {}
    return spark.readStream.schema(schema).options(**options).parquet(str(path))
