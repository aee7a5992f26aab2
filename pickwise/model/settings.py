"""Training run settings, stopping criteria and the hyperparameter grid for sweeps."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from typing import NamedTuple

from pickwise.model.network import Architecture


@dataclass(frozen=True)
class RunSettings(Architecture):
    """Network architecture and training hyperparameters.

    Examples are split into shards of about ``shard_examples``, or up to four times that for large datasets. Up to
    ``parallel_shards`` shards are trained on in parallel, each with exactly this batch size and learning rate,
    and the results are then averaged.
    """

    batch_size: int = 512
    learning_rate: float = 1e-4
    weight_decay: float = 1e-5
    seed: int = 1
    shard_examples: int = 4096
    parallel_shards: int = 256

    @property
    def architecture(self) -> Architecture:
        return Architecture(
            **{field.name: getattr(self, field.name) for field in fields(Architecture)}
        )

    def as_config(self, dataset: str) -> dict:
        """Return the settings as a run config with dotted keys."""
        keys = CONFIG_KEYS | SHARDING_KEYS
        return {
            keys[name].key: value
            for name, value in {"artifact_id": dataset, **asdict(self)}.items()
        }


class ConfigKey(NamedTuple):
    key: str
    sql_type: str


# Key and SQL type of each setting in the logged run config; artifact_id identifies the dataset.
CONFIG_KEYS = {
    "artifact_id": ConfigKey("data.artifact_id", "string"),
    "batch_size": ConfigKey("data.batch_size", "int"),
    "learning_rate": ConfigKey("model.learning_rate", "double"),
    "weight_decay": ConfigKey("model.weight_decay", "double"),
    "embedding_size": ConfigKey("model.embedding_size", "int"),
    "graph_layers": ConfigKey("model.team_convolution.layers", "array<int>"),
    "dense_layers": ConfigKey("model.layers", "array<int>"),
    "is_symmetric": ConfigKey("model.symmetric", "boolean"),
    "seed": ConfigKey("reproducibility.seed", "int"),
    "num_heroes": ConfigKey("model.num_heroes", "int"),
    "teammate_connections": ConfigKey(
        "model.team_convolution.teammate_connections", "boolean"
    ),
    "opponent_connections": ConfigKey(
        "model.team_convolution.opponent_connections", "boolean"
    ),
}

# Also logged, but omitted from run reports because all trials in a sweep share them.
SHARDING_KEYS = {
    "shard_examples": ConfigKey("data.shard_examples", "int"),
    "parallel_shards": ConfigKey("data.parallel_shards", "int"),
}


@dataclass(frozen=True)
class EarlyStopping:
    """Validation interval, stopping criteria and number of best checkpoints to retain for a run."""

    max_epochs: int = 1000
    check_every: int = 2
    patience: int = 3
    keep_best: int = 3


@dataclass(frozen=True)
class SuccessiveHalving:
    """Promotes one in ``factor`` runs at each rung of a sweep: validation checks ``first_rung * factor**k``."""

    first_rung: int = 5
    factor: int = 3

    def __post_init__(self) -> None:
        if self.first_rung < 1 or self.factor < 2:
            raise ValueError(f"rungs must start at a check and grow: {self}")

    def rungs(self, last_check: int) -> list[int]:
        checks = (
            self.first_rung * self.factor**power
            for power in range(last_check.bit_length())
        )
        return [check for check in checks if check <= last_check]


@dataclass(frozen=True)
class ParameterGrid:
    """Cartesian product of hyperparameter values. Points are zero-indexed, and the last parameter varies fastest."""

    values: Mapping[str, Sequence]

    @property
    def size(self) -> int:
        return math.prod(len(options) for options in self.values.values())

    @property
    def strides(self) -> dict[str, int]:
        """The grid index offset between consecutive values of each parameter."""
        sizes = [len(options) for options in self.values.values()]
        return {
            name: math.prod(sizes[axis + 1 :]) for axis, name in enumerate(self.values)
        }

    def point(self, point_idx: int) -> dict:
        strides = self.strides
        return {
            name: options[point_idx // strides[name] % len(options)]
            for name, options in self.values.items()
        }


# Default hyperparameter search space for sweeps.
FULL_GRID = ParameterGrid(
    {
        "batch_size": [128, 256, 512, 1024],
        "learning_rate": [1e-3, 1e-4, 1e-5],
        "weight_decay": [1e-4, 1e-5],
        "embedding_size": [32, 64, 128, 256],
        "graph_layers": [
            [32, 32],
            [64, 64],
            [128, 128],
            [256, 128],
            [128, 64],
            [64, 32],
            [64, 64, 64],
            [32, 32, 32],
        ],
        "dense_layers": [[32], [64], [128], [256], [32, 32], [64, 64], [128, 128]],
        "is_symmetric": [False, True],
    }
)
