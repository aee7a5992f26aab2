"""Helpers for building small test tables and comparing results."""

import datetime as dt
import json
import math
import shutil
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from pickwise.schemas import TABLES
from pickwise.session import to_arrow_table, create_local_df

NOON = dt.datetime(2023, 1, 1, 12)
IN_TRAINING_PATCH = 1_672_000_000


class Stop(Exception):
    """Simulated failure that interrupts a running job."""


def stop(*_args, **_kwargs):
    raise Stop


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def record(match_id, **overrides):
    """Build a match record whose defaults pass the compaction and training filters."""
    defaults = {
        "radiant_win": True,
        "start_time": IN_TRAINING_PATCH,
        "avg_rank_tier": 70,
    }
    return {
        "match_id": match_id,
        **defaults,
        "radiant_team": "1,2,3,4,5",
        "dire_team": "6,7,8,9,10",
    } | overrides


def served(match_id, minutes=0, **overrides):
    return record(match_id, fetched_at=at(minutes), **overrides)


def stored_file(name, content, minutes=0):
    payload = content if isinstance(content, str) else json.dumps(content)
    return {"file_name": name, "payload": payload, "written_at": at(minutes)}


def make_df(spark, table, rows):
    return create_local_df(spark, rows, TABLES[table])


def write_parquet(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, TABLES[table]), path)


def write_tables(folder, tables, others_from=None):
    """Write ``tables`` to ``folder`` and copy the remaining tables from the ``others_from`` folder."""
    for table in TABLES:
        if table in tables:
            write_parquet(folder / f"{table}.parquet", table, tables[table])
        elif others_from and Path(others_from, f"{table}.parquet").exists():
            shutil.copyfile(
                Path(others_from, f"{table}.parquet"), folder / f"{table}.parquet"
            )
    return str(folder)


def read_table_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def count_rows_on_disk(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def snapshot(folder, pattern="*"):
    """Map each matching file under a folder to its size and modification time, for change detection."""
    files = filter(Path.is_file, Path(folder).rglob(pattern))
    return {file: (file.stat().st_size, file.stat().st_mtime_ns) for file in files}


def collect_plan_nodes(df):
    """Run a query and return the nodes of its final physical plan as (name, metrics, descendants)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()

    def flatten_plan(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec" or class_name.endswith(
            "QueryStageExec"
        ):
            return flatten_plan(
                node.executedPlan()
                if class_name.startswith("Adaptive")
                else node.plan()
            )
        metrics = node.metrics().toList()
        children = node.children()
        pairs = (metrics.apply(index) for index in range(metrics.size()))
        descendants = [
            entry
            for index in range(children.size())
            for entry in flatten_plan(children.apply(index))
        ]
        return [
            (
                node.nodeName(),
                {metric._1(): metric._2().value() for metric in pairs},
                descendants,
            ),
            *descendants,
        ]

    return flatten_plan(execution.executedPlan())


def sum_scan_metric(df, metric):
    """Sum a metric such as 'numFiles' over a query's Parquet scans."""
    return sum(
        metrics[metric]
        for name, metrics, _ in collect_plan_nodes(df)
        if name.startswith("Scan parquet")
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"


def assert_matches_sql(df, sql, folder):
    with duckdb.connect() as connection:
        for table in TABLES:
            if Path(folder, f"{table}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
                )
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(collect_tuples(df), expected.fetchall())


def _is_vector(value):
    return isinstance(value, list) and bool(value) and isinstance(value[0], float)


def _sort_key(value):
    if _is_vector(value):
        return _sort_key(sum(value))
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1, round(value, 6)) if math.isfinite(value) else (2, str(value))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance):
    if _is_vector(actual) and _is_vector(expected):
        return len(actual) == len(expected) and math.dist(actual, expected) <= tolerance
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
