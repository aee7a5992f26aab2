"""DuckDB SQL equivalents of the training run and sweep reports."""

from pickwise.model.settings import CONFIG_KEYS, FULL_GRID
from pickwise.queries.inputs_sql import json_integer, json_text

_DEFAULTS = {
    "artifact_id": "NULL",
    "batch_size": "512",
    "learning_rate": "1e-4",
    "weight_decay": "1e-5",
    "embedding_size": "64",
    "graph_layers": "[64, 64, 64]",
    "dense_layers": "[64, 32, 32]",
    "is_symmetric": "true",
    "seed": "1",
    "num_heroes": "139",
    "teammate_connections": "true",
    "opponent_connections": "true",
}


def _setting_sql(name: str) -> str:
    key, sql_type = CONFIG_KEYS[name]
    path = f'$."{key}"'
    value = f"if(json_type(config, '{path}') = 'OBJECT', json_extract(config, '{path}.value'), (config -> '{path}'))"
    items = f"[{json_integer('item', 'INT')} FOR item IN json_extract({value}, '$[*]')]"
    typed_value = {
        "string": json_text(value),
        "int": json_integer(value, "INT"),
        "double": f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({value} AS DOUBLE) END",
        "boolean": f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN CAST({value} AS BOOLEAN) END",
        "array<int>": f"CASE WHEN json_type({value}) = 'ARRAY' AND list_count({items}) = len({items}) THEN {items} END",
    }[sql_type]
    return f"""CASE WHEN json_type(config) = 'OBJECT'
        THEN if(json_exists(config, '{path}'), {typed_value}, {_DEFAULTS[name]}) END AS {name}"""


_SETTINGS = f"""settings AS (
    SELECT *, {", ".join(map(_setting_sql, CONFIG_KEYS))}
    FROM (SELECT *, TRY_CAST(config_json AS JSON) AS config FROM training_runs)
)"""


def _grid_values_sql(name: str) -> str:
    element_type = CONFIG_KEYS[name].sql_type.replace("array<int>", "int[]")
    return f"CAST({FULL_GRID.values[name]} AS {element_type}[])"


_GRID_COLUMNS = ", ".join(FULL_GRID.values)
_GRID_POINT_PARAMS = ", ".join(
    f"({_grid_values_sql(name)})[point_no // {stride} % {len(FULL_GRID.values[name])} + 1] AS {name}"
    for name, stride in zip(FULL_GRID.values, (2688, 896, 448, 112, 14, 2, 1))
)
_GRID = f"grid AS (SELECT CAST(range AS INT) AS point_no, {_GRID_POINT_PARAMS} FROM range(10752))"

_VALIDATION_CHECKS = """checks AS (
    SELECT run_id, epoch_no, val_loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch_no) AS check_no
    FROM (SELECT DISTINCT ON (run_id, epoch_no) * FROM run_metrics ORDER BY logged_at DESC)
    WHERE val_loss IS NOT NULL
)"""

_BEST_LOSSES = f"""{_VALIDATION_CHECKS},
best AS (
    SELECT run_id, min(val_loss) AS best_loss, first(epoch_no ORDER BY val_loss, epoch_no) AS best_epoch
    FROM checks WHERE isfinite(val_loss) GROUP BY run_id
)"""

EARLY_STOP_DECISIONS = f"""{_VALIDATION_CHECKS},
flagged AS (
    SELECT *, isfinite(val_loss) AND coalesce(val_loss < min(val_loss) OVER earlier, true) AS improves FROM checks
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
assessed AS (
    SELECT *, CASE WHEN NOT isfinite(val_loss) THEN 'diverged' WHEN NOT bool_or(improves) OVER recent THEN 'patience'
              END AS cause
    FROM flagged WINDOW recent AS (PARTITION BY run_id ORDER BY epoch_no ROWS 2 PRECEDING)
),
stopped AS (SELECT *, min(epoch_no) FILTER (cause IS NOT NULL) OVER (PARTITION BY run_id) AS stop_epoch FROM assessed),
verdicts AS (
    SELECT run_id, count(*) AS checks, max(epoch_no) AS last_epoch, stop_epoch,
           coalesce(max(cause) FILTER (epoch_no = stop_epoch), 'none') AS reason,
           max(epoch_no) FILTER (improves AND coalesce(epoch_no < stop_epoch, true)) AS best_epoch,
           min(val_loss) FILTER (improves AND coalesce(epoch_no < stop_epoch, true)) AS best_loss,
           count(*) FILTER (epoch_no > stop_epoch) AS wasted_checks
    FROM stopped GROUP BY run_id, stop_epoch
)"""

RUN_CONFIGS = f"""
WITH {_SETTINGS}
SELECT run_id, CASE WHEN json_type(config) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                    WHEN artifact_id IS NULL THEN 'no_dataset' ELSE 'ok' END AS status, {", ".join(CONFIG_KEYS)}
FROM settings"""

EARLY_STOP_POINTS = f"""
WITH {EARLY_STOP_DECISIONS} SELECT run_id, reason, stop_epoch, best_epoch, best_loss, wasted_checks FROM verdicts"""

BEST_CHECKPOINTS = f"""
WITH {_VALIDATION_CHECKS}
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch_no) AS INT) AS place,
       epoch_no, val_loss
FROM checks WHERE isfinite(val_loss) QUALIFY place <= 3"""

GRID_COVERAGE = f"""
WITH {_SETTINGS}, {_GRID}, {_BEST_LOSSES}
SELECT point_no, {_GRID_COLUMNS}, count(run_id) AS runs, min(best_loss) AS best_loss,
       first(run_id ORDER BY best.best_loss, run_id) FILTER (best.best_loss IS NOT NULL) AS best_run_id
FROM grid LEFT JOIN settings USING ({_GRID_COLUMNS}) LEFT JOIN best USING (run_id) GROUP BY point_no, {_GRID_COLUMNS}"""

PENDING_POINTS = f"""
WITH {_SETTINGS}, {_GRID},
uncovered AS (
    SELECT sweep_id, CAST(unnest(range(10752)) AS INT) AS point_no
    FROM (SELECT DISTINCT sweep_id FROM settings WHERE sweep_id IS NOT NULL)
    EXCEPT
    SELECT sweep_id, point_no FROM settings JOIN grid USING ({_GRID_COLUMNS}) WHERE run_state IN ('finished', 'running')
)
SELECT sweep_id, CAST(row_number() OVER (PARTITION BY sweep_id ORDER BY point_no) AS INT) AS place, point_no,
       count(*) OVER (PARTITION BY sweep_id) AS remaining
FROM uncovered QUALIFY place <= 100"""

LEADERBOARD = f"""
WITH {_BEST_LOSSES}
SELECT run_id, sweep_id, run_state, best_loss, best_epoch,
       CAST(row_number() OVER (PARTITION BY sweep_id ORDER BY best_loss NULLS LAST, run_id) AS INT) AS place
FROM training_runs LEFT JOIN best USING (run_id) WHERE sweep_id IS NOT NULL"""

_PARAM_VALUE_INDICES = " UNION ALL ".join(
    f"""SELECT run_id, '{CONFIG_KEYS[name].key}' AS setting_key,
        coalesce(list_position({_grid_values_sql(name)}, {name}), 0) - 1 AS value_no FROM settings WHERE sweep_id IS NOT NULL"""
    for name in FULL_GRID.values
)

PARAMETER_EFFECTS = f"""
WITH {_SETTINGS}, {_BEST_LOSSES}
SELECT setting_key, value_no, count(*) AS runs, avg(best_loss) AS mean_best_loss, min(best_loss) AS min_best_loss
FROM ({_PARAM_VALUE_INDICES}) JOIN best USING (run_id) GROUP BY ALL"""

EARLY_TERMINATIONS = f"""
WITH RECURSIVE {_VALIDATION_CHECKS},
standings (run_id, sweep_id, rung, next_check, goes_on) AS (
    SELECT run_id, sweep_id, 0, 5, true FROM training_runs WHERE sweep_id IS NOT NULL
    UNION ALL
    SELECT run_id, sweep_id, rung + 1, next_check * 3,
           row_number() OVER (PARTITION BY sweep_id ORDER BY if(isfinite(val_loss), val_loss, NULL) NULLS LAST, run_id)
               <= ceil(count(*) OVER (PARTITION BY sweep_id) / 3)
    FROM standings JOIN checks USING (run_id) WHERE goes_on AND check_no = next_check
)
SELECT run_id, sweep_id, max(rung) FILTER (goes_on) AS rungs_passed,
       max(next_check // 3) FILTER (NOT goes_on) AS ended_at_check
FROM standings GROUP BY ALL"""
