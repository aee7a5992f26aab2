"""Lazy loading of saved networks inside tasks, so that a job can use any number of models in one pass."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_list, get, sha2, struct, when

from pickwise.model.network import Architecture, Network
from pickwise.session import new_scratch_path
from pickwise.sources.folders import Folder

# Size limit of each task's model cache: about 300 networks with the default settings.
HELD_BYTES = 128 * 2**20


class ModelLoader:
    """Loads a network in double precision when indexed by model_ref. The driver holds only the ``architectures``.

    ``settings`` and ``weights`` are rows of the registry's tables. Spark copies the weights into the shared scratch
    folder, partitioned by model.
    """

    def __init__(self, settings: Mapping[str, dict], weights: DataFrame):
        self._folder = Folder.at(
            weights.sparkSession, new_scratch_path(weights.sparkSession, "shelf")
        )
        self._held = {}
        observation = Observation()
        hero_count = when(
            col("tensor_name") == "embedding", struct("model_ref", get("dims", 0))
        )
        selected_df = weights.where(col("model_ref").isin(list(settings))).withColumn(
            "model", sha2("model_ref", 256)
        )
        if settings:
            observed_df = selected_df.observe(
                observation, collect_list(hero_count).alias("sizes")
            )
            observed_df.write.partitionBy("model").parquet(self._folder.uri)
        hero_counts = dict(observation.get["sizes"]) if settings else {}
        self.architectures = {
            ref: Architecture(**config, num_heroes=hero_counts.get(ref, 0))
            for ref, config in settings.items()
        }

    def __getitem__(self, model_ref: str) -> Network:
        if model_ref not in self._held:
            # Evict the newest entry first (LIFO). Jobs cycle through the models, so the oldest is always needed next.
            while (
                sum(network.parameters.nbytes for network in self._held.values())
                > HELD_BYTES
            ):
                self._held.popitem()
            rows = (
                self._folder / f"model={hashlib.sha256(model_ref.encode()).hexdigest()}"
            ).read_parquet()
            self._held[model_ref] = build_network(
                model_ref,
                self.architectures[model_ref],
                rows_to_tensors(rows),
                np.float64,
            )
        return self._held[model_ref]


def rows_to_tensors(rows: pa.Table) -> dict[str, np.ndarray]:
    """Convert one model's ``model_weights`` rows to arrays keyed by tensor name."""
    entries = zip(
        rows["tensor_name"].to_pylist(), rows["dims"].to_pylist(), rows["weights"]
    )
    return {
        name: weights.values.to_numpy().reshape(dims) for name, dims, weights in entries
    }


def build_network(
    model_ref: str,
    architecture: Architecture,
    tensors: Mapping[str, np.ndarray],
    dtype: type,
) -> Network:
    if {name: tensor.shape for name, tensor in tensors.items()} != architecture.shapes:
        raise ValueError(f"the tensors of {model_ref!r} don't fit its settings")
    parameters = np.concatenate(
        [tensors[name].ravel() for name in architecture.shapes], dtype=dtype
    )
    return Network(architecture, parameters)
