"""Spark session helpers and the shared scratch directory for intermediate tables."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Streaming queries and training loops rebuild the same plans repeatedly, so enlarge the codegen cache and disable
# call site capture for every Column.
_DEFAULT_SPARK_CONF = {
    "spark.app.name": "pickwise",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MERGE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """A session tuned for these jobs. Master, memory and ``spark.checkpoint.dir`` come from the cluster's settings.

    The library works with any other session too.
    """
    return SparkSession.builder.config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    ).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path nobody has used yet, inside the shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pickwise-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    order: str,
    options: Mapping | None = None,
) -> None:
    """Write ``rows`` partitioned by ``columns`` and sorted by ``order``, leaving other partitions untouched.

    With dynamic partition overwrite, Spark writes to a per-job staging directory and then moves each partition into
    place. Unlike an append, this never exposes a partial partition or commits files left by a failed job. Callers
    include a partition column with a previously unused number, so no existing file is removed.
    """
    writer = (
        rows.sortWithinPartitions(*columns, order)
        .write.options(**options or {})
        .partitionBy(*columns)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` in the scratch directory. The result has no lineage and survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    # By default a cached plan's small shuffle partitions aren't coalesced, adding task overhead to every later pass.
    with configured(rows.sparkSession, {_MERGE_CACHED_PARTITIONS: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def repartition_by_row_count(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition a materialized table by row count, for small but expensive rows where byte size is a poor guide.

    The task count scales with the row count, not just the currently available cores. This keeps task retries cheap
    and leaves work for executors that join later.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(df.count() / rows_per_task)))


def to_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_local_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model weights, that can be read without a Python worker."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)
