"""Save and load fitted models so they can be reused across jobs and corpora."""

from __future__ import annotations

import json
from dataclasses import asdict, astuple

import numpy as np
from pyspark.sql import SparkSession

from pickwise.llm.contexts import ContextTree, Smoothing
from pickwise.llm.rules import Condition, RuleEnsemble
from pickwise.llm.suffix_tree import BucketSalting, SuffixTree, TreeSettings
from pickwise.llm.toxicity import ToxicityModel
from pickwise.llm.vocabulary import Vocabulary
from pickwise.sources.folders import Folder

Model = RuleEnsemble | ToxicityModel | SuffixTree

_METADATA_FILE = "model.json"
_TREE_TABLES = ("counts.parquet", "branches.parquet", "words.parquet")


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a folder that does not already contain one.

    The metadata file is written last, so an interrupted job never leaves a loadable partial model.
    Spark copies a suffix tree's tables into the folder, so they outlive the shared folder they were created in.
    """
    folder = Folder.at(spark, path)
    if folder.read(_METADATA_FILE) is not None:
        raise FileExistsError(f"{folder.uri} holds a model already")
    match model:
        case RuleEnsemble():
            rules = [
                {"if": list(map(astuple, rule)), "weight": weight}
                for rule, weight in model.weights.items()
            ]
            metadata = {"kind": "rules", "intercept": model.intercept, "rules": rules}
        case ToxicityModel():
            metadata = {"kind": "toxicity", **asdict(model)}
        case SuffixTree():
            for table, name in zip(
                (model.counts, model.branches, model.vocabulary.table), _TREE_TABLES
            ):
                table.write.parquet((folder / name).uri, compression="zstd")
            components = {
                name: asdict(getattr(model, name))
                for name in ("smoothing", "lanes", "settings")
            }
            steps = [model.vocabulary.firsts, model.vocabulary.counts]
            metadata = {
                "kind": "suffix_tree",
                "suffixes": model.suffixes,
                "steps": steps,
                **components,
            }
        case _:
            raise TypeError(f"not a model: {type(model).__name__}")
    folder.write(
        _METADATA_FILE, json.dumps(metadata, default=_serialize_array).encode()
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model from a folder. It produces exactly the same scores as the original."""
    folder = Folder.at(spark, path)
    if (metadata_json := folder.read(_METADATA_FILE)) is None:
        raise FileNotFoundError(f"{folder.uri} holds no model")
    match json.loads(metadata_json, object_hook=_deserialize_array):
        case {"kind": "rules", "intercept": intercept, "rules": rules}:
            weights = {
                tuple(Condition(*parts) for parts in rule["if"]): rule["weight"]
                for rule in rules
            }
            return RuleEnsemble(intercept, weights)
        case {"kind": "toxicity", **fields}:
            return ToxicityModel(**fields)
        case {
            "kind": "suffix_tree",
            "steps": steps,
            "smoothing": {"contexts": contexts, **rest},
            **parts,
        }:
            counts, branches, words = (
                spark.read.parquet((folder / name).uri) for name in _TREE_TABLES
            )
            smoothing = Smoothing(ContextTree(**contexts), **rest)
            salting = BucketSalting(**parts["lanes"])
            vocabulary = Vocabulary(words, *steps)
            settings = TreeSettings(**parts["settings"])
            return SuffixTree(
                vocabulary,
                smoothing,
                parts["suffixes"],
                counts,
                salting,
                branches,
                settings,
            )
    raise ValueError(f"{folder.uri} holds a model of no known kind")


def _serialize_array(array: np.ndarray) -> dict:
    return {"dtype": array.dtype.name, "values": array.tolist()}


def _deserialize_array(fields: dict) -> dict | np.ndarray:
    return (
        np.array(fields["values"], fields["dtype"])
        if fields.keys() == {"dtype", "values"}
        else fields
    )
