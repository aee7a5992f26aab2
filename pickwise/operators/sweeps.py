"""Hyperparameter sweep reports built from recorded runs. Runs may be heavily skewed towards a single sweep."""

from __future__ import annotations

import json
import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    from_json,
    get,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pickwise.functions.metrics import is_finite
from pickwise.model.settings import (
    CONFIG_KEYS,
    FULL_GRID,
    ParameterGrid,
    SuccessiveHalving,
)
from pickwise.operators.ordering import rank_within_groups
from pickwise.operators.runs import best_losses, check_history, with_settings
from pickwise.session import materialize

# A grid point is covered, and needs no further run, while it has a run in one of these states.
COVERING_STATES = ("finished", "running")


def filter_sweep_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that belong to a sweep, excluding manually started runs."""
    return runs.where(col("sweep_id").isNotNull())


def with_grid_point(runs: DataFrame, grid: ParameterGrid = FULL_GRID) -> DataFrame:
    """Add each run's grid index as ``point_no``; null if any setting is null or not in the grid."""
    offsets = (
        _value_index(grid, name) * stride for name, stride in grid.strides.items()
    )
    return with_settings(runs, grid.values).withColumn(
        "point_no", reduce(operator.add, offsets)
    )


def compute_grid_coverage(
    runs: DataFrame, metrics: DataFrame, grid: ParameterGrid = FULL_GRID
) -> DataFrame:
    """Return every grid point with its settings, run count and best run."""
    point_no = col("id").cast("int")
    setting_columns = (
        _grid_values(grid, name)[
            (floor(point_no / stride) % len(grid.values[name])).cast("int")
        ].alias(name)
        for name, stride in grid.strides.items()
    )
    grid_points = runs.sparkSession.range(grid.size).select(
        point_no.alias("point_no"), *setting_columns
    )
    best_run = F.min(when(col("best_loss").isNotNull(), struct("best_loss", "run_id")))
    point_stats = (
        with_grid_point(runs, grid)
        .join(best_losses(metrics), "run_id", "left")
        .groupBy("point_no")
        .agg(
            count("*").alias("runs"),
            best_run["best_loss"].alias("best_loss"),
            best_run["run_id"].alias("best_run_id"),
        )
    )
    return grid_points.join(point_stats, "point_no", "left").withColumn(
        "runs", zeroifnull("runs")
    )


def find_pending_points(
    runs: DataFrame, limit: int, grid: ParameterGrid = FULL_GRID
) -> DataFrame:
    """Return the first ``limit`` uncovered grid points of each sweep, with the total number remaining."""
    covered_point = when(col("run_state").isin(*COVERING_STATES), col("point_no"))
    # The collected set is bounded by the grid size, regardless of how many runs the sweep has.
    sweeps = (
        with_grid_point(filter_sweep_runs(runs), grid)
        .groupBy("sweep_id")
        .agg(collect_set(covered_point).alias("covered"))
    )
    covered_count = array_size("covered")
    candidates = sequence(lit(0), least(covered_count + limit, lit(grid.size)) - 1)
    pending_points = posexplode(
        F.slice(array_except(candidates, "covered"), 1, limit)
    ).alias("place", "point_no")
    remaining_count = (grid.size - covered_count).cast("bigint").alias("remaining")
    return sweeps.select("sweep_id", pending_points, remaining_count).withColumn(
        "place", col("place") + 1
    )


def build_leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank the runs of each sweep by best validation loss, nulls last, and add the rank as ``place``."""
    scored = (
        filter_sweep_runs(runs)
        .select("run_id", "sweep_id", "run_state")
        .join(best_losses(metrics), "run_id", "left")
    )
    ranked = rank_within_groups(
        scored, [asc_nulls_last("best_loss"), "run_id"], keys=["sweep_id"]
    )
    return ranked.select(*scored.columns, col("place").cast("int"))


def compute_parameter_effects(
    runs: DataFrame, metrics: DataFrame, grid: ParameterGrid = FULL_GRID
) -> DataFrame:
    """Aggregate the best losses of sweep runs by setting and ``value_no`` (the value's grid index, or -1 if absent)."""
    setting_structs = (
        struct(
            lit(CONFIG_KEYS[name].key).alias("setting_key"),
            coalesce(_value_index(grid, name), lit(-1)).alias("value_no"),
        )
        for name in grid.values
    )
    return (
        with_settings(filter_sweep_runs(runs), grid.values)
        .join(best_losses(metrics), "run_id")
        .select("best_loss", inline(array(*setting_structs)))
        .groupBy("setting_key", "value_no")
        .agg(
            count("*").alias("runs"),
            avg("best_loss").alias("mean_best_loss"),
            F.min("best_loss").alias("min_best_loss"),
        )
    )


def replay_successive_halving(
    runs: DataFrame,
    metrics: DataFrame,
    halving: SuccessiveHalving = SuccessiveHalving(),
) -> DataFrame:
    """Replay successive halving and return each sweep run's ``rungs_passed`` and the check that prunes it, if any."""
    rungs = halving.rungs(2**31 - 1)
    loss = (
        when(is_finite(col("val_loss")), col("val_loss"))
        .otherwise(math.inf)
        .alias("loss")
    )
    rung_losses = (
        check_history(metrics)
        .where(col("check_no").isin(rungs))
        .groupBy("run_id")
        .agg(sort_array(collect_list(struct("check_no", loss)))["loss"].alias("losses"))
    )
    rungs_reached = zeroifnull(array_size("losses"))
    ended_at = col("ended_at_check")
    sweep_runs = filter_sweep_runs(runs).select(
        "run_id", "sweep_id", lit(None).cast("int").alias("ended_at_check")
    )
    run_states = materialize(
        sweep_runs.join(rung_losses, "run_id", "left"), "rung-losses"
    )
    max_sweep_size, max_rungs_reached = (
        run_states.groupBy("sweep_id")
        .agg(count("*").alias("runs"), F.max(rungs_reached).alias("reached"))
        .agg(F.max("runs"), zeroifnull(F.max("reached")))
        .first()
    )

    for rung_no, check_no in enumerate(rungs[:max_rungs_reached]):
        rung_columns = {
            "contends": ended_at.isNull() & (rungs_reached > rung_no),
            "loss": get("losses", rung_no),
        }
        ranked = rank_within_groups(
            run_states.withColumns(rung_columns),
            ["loss", "run_id"],
            ["sweep_id", "contends"],
            max_sweep_size,
        )
        should_prune = col("contends") & (
            (col("place") - 1) * halving.factor >= col("group_size")
        )
        run_states = ranked.withColumn(
            "ended_at_check", when(should_prune, check_no).otherwise(ended_at)
        )
        run_states = run_states.drop(*rung_columns, "place", "group_size")

    rungs_passed = coalesce(
        array_position(lit(rungs), ended_at) - 1, rungs_reached
    ).cast("int")
    return run_states.select(
        "run_id", "sweep_id", rungs_passed.alias("rungs_passed"), ended_at
    )


def _grid_values(grid: ParameterGrid, name: str) -> Column:
    return from_json(
        lit(json.dumps(grid.values[name])), f"array<{CONFIG_KEYS[name].sql_type}>"
    )


def _value_index(grid: ParameterGrid, name: str) -> Column:
    return (
        nullif(array_position(_grid_values(grid, name), col(name)), lit(0)) - 1
    ).cast("int")
