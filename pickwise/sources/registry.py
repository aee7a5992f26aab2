"""A table-backed model registry: settings are stored in ``saved_models``, tensors in ``model_weights``."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import asdict
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    transform,
    zeroifnull,
)

from pickwise.game import NUM_HEROES
from pickwise.model.linear import LinearModel
from pickwise.model.network import Architecture, Network
from pickwise.sources.folders import Folder
from pickwise.sources.shelf import ModelLoader, build_network, rows_to_tensors
from pickwise.sources.tables import overwrite_owner_rows, read_table, table_path
from pickwise.sources.versions import claim_version


class ModelRegistry:
    """Saves and loads the models in a registry folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @cached_property
    def folder(self) -> Folder:
        return Folder.at(self.spark, self.path)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def has_table(self, name: str) -> bool:
        return Folder(table_path(self.folder.uri, name)).exists()

    def load(self, model_ref: str) -> Network:
        """Load a saved network, validating its tensor shapes against its settings."""
        model_filter = col("model_ref") == model_ref
        settings = _collect_settings(self.table("saved_models").where(model_filter))
        if not settings:
            raise KeyError(f"{self.path} has no model {model_ref!r}")
        tensors = rows_to_tensors(
            self.table("model_weights").where(model_filter).toArrow()
        )
        architecture = Architecture(
            **settings[model_ref], num_heroes=len(tensors.get("embedding", ()))
        )
        return build_network(model_ref, architecture, tensors, np.float32)

    def shelf(self, requests_df: DataFrame | None = None) -> ModelLoader:
        """Return a loader for all networks saved so far, or only those in ``requests_df``'s ``model_ref`` column."""
        models_df = self.table("saved_models")
        if requests_df is not None:
            models_df = models_df.join(
                requests_df.select("model_ref").distinct(), "model_ref"
            )
        return ModelLoader(_collect_settings(models_df), self.table("model_weights"))

    def copy_from(self, other: ModelRegistry) -> None:
        """Initialize this registry with the networks of another."""
        for table in ("model_weights", "saved_models"):
            other.table(table).write.parquet(table_path(self.path, table))

    def publish(self, name: str, network: Network, lineage: Mapping) -> str:
        """Save a checkpoint as ``name``:vN, the next version of that name, and return this reference.

        ``lineage`` is its row in ``model_versions``. Republishing the same run and epoch returns the same version.
        """
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a model's name may hold letters, digits, _ and -, got {name!r}"
            )
        max_version = 0
        if self.has_table("saved_models"):
            version = regexp_extract("model_ref", rf"\A{name}:v([0-9]+)\z", 1).try_cast(
                "bigint"
            )
            max_version = (
                self.table("saved_models").agg(zeroifnull(F.max(version))).first()[0]
            )
        owner = f"{lineage['run_id']}_{lineage['epoch_no']}"
        model_ref = f"{name}:v{claim_version(self.folder / f'versions/{name}', owner, max_version)}"
        overwrite_owner_rows(
            self.folder,
            "model_versions",
            model_ref,
            [{"model_ref": model_ref, **lineage}],
        )
        self.export(model_ref, network)
        return model_ref

    def export(self, model_ref: str, network: Network) -> None:
        """Save a network in single precision. Settings are written last, so a listed model always has its tensors."""
        tensor_rows = (
            {
                "model_ref": model_ref,
                "tensor_name": name,
                "dims": tensor.shape,
                "weights": tensor.astype("f4").ravel(),
            }
            for name, tensor in network.tensors.items()
        )
        overwrite_owner_rows(self.folder, "model_weights", model_ref, tensor_rows)
        overwrite_owner_rows(
            self.folder,
            "saved_models",
            model_ref,
            [{"model_ref": model_ref, **asdict(network.architecture)}],
        )

    def hero_vectors(self) -> DataFrame:
        """Return every network's hero embeddings, one row per model_ref and hero_id."""
        num_heroes = col("dims")[0]
        dim = col("dims")[1]
        vectors = transform(
            sequence(lit(0), num_heroes - 1),
            lambda row: F.slice("weights", row * dim + 1, dim),
        )
        return (
            self.table("model_weights")
            .where(col("tensor_name") == "embedding")
            .select("model_ref", posexplode(vectors).alias("hero_id", "embedding"))
            .withColumn("hero_id", col("hero_id").cast("bigint"))
        )

    def export_linear(self, model_ref: str, model: LinearModel) -> None:
        """Save a linear model: one row per hero in ``hero_weights``, then its summary in ``linear_models``."""
        overwrite_owner_rows(
            self.folder,
            "hero_weights",
            model_ref,
            ({"model_ref": model_ref, **hero} for hero in model.heroes()),
        )
        overwrite_owner_rows(
            self.folder,
            "linear_models",
            model_ref,
            [{"model_ref": model_ref, **asdict(model)}],
        )

    def load_linear(self, model_ref: str) -> LinearModel:
        model_filter = col("model_ref") == model_ref
        summary = (
            self.table("linear_models").where(model_filter).drop("model_ref").first()
        )
        if summary is None:
            raise KeyError(f"{self.path} has no linear model {model_ref!r}")
        weights = np.zeros(NUM_HEROES)
        picks = np.zeros(NUM_HEROES, np.int64)
        for hero in self.table("hero_weights").where(model_filter).collect():
            weights[hero["hero_id"]], picks[hero["hero_id"]] = (
                hero["weight"],
                hero["picks"],
            )
        return LinearModel(weights, picks, **summary.asDict())


def _collect_settings(models_df: DataFrame) -> dict[str, dict]:
    return {
        settings.pop("model_ref"): settings
        for settings in (row.asDict() for row in models_df.collect())
    }
