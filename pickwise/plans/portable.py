"""Export saved networks as ONNX files and score matches from a folder of ONNX models."""

from __future__ import annotations

from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pickwise.model.network import Architecture
from pickwise.model.onnx_file import to_onnx
from pickwise.operators.matches import with_draft
from pickwise.operators.onnx_scoring import MODEL_FILE, score_with_onnx_models
from pickwise.session import materialize
from pickwise.sources.folders import Folder
from pickwise.sources.registry import ModelRegistry
from pickwise.sources.shelf import build_network, rows_to_tensors


def export_all(registry: ModelRegistry, output_dir: str) -> DataFrame:
    """Export each saved network to ``<output_dir>/model_ref=<reference>/model.onnx``; return file locations and sizes.

    Executors build the files and write each one atomically, so no weights pass through the driver.
    """
    folder = Folder.at(registry.spark, output_dir)

    def export_model(saved_models: pa.Table, weights: pa.Table) -> pa.Table:
        exported_files = []
        tensors = rows_to_tensors(weights)
        for settings in saved_models.to_pylist():
            model_ref = settings.pop("model_ref")
            architecture = Architecture(
                **settings, num_heroes=len(tensors.get("embedding", ()))
            )
            onnx_bytes = to_onnx(
                build_network(model_ref, architecture, tensors, np.float32)
            )
            model_folder = folder / f"model_ref={quote(model_ref, safe='')}"
            model_folder.write(MODEL_FILE, onnx_bytes)
            exported_files.append(
                {
                    "model_ref": model_ref,
                    "location": (model_folder / MODEL_FILE).uri,
                    "length": len(onnx_bytes),
                }
            )
        return pa.Table.from_pylist(exported_files)

    settings, weights = (
        registry.table(name).groupBy("model_ref")
        for name in ("saved_models", "model_weights")
    )
    files = settings.cogroup(weights).applyInArrow(
        export_model, "model_ref string, location string, length bigint"
    )
    return materialize(files, "exported-models")


def score_from_files(matches: DataFrame, models_dir: str) -> DataFrame:
    """Return the ``win_probability`` per match and model file in ``models_dir``; null if the draft is not scorable.

    Scoring depends only on the ONNX files, so they may also be produced by another program.
    """
    folder = Folder.at(matches.sparkSession, models_dir)
    model_folders = {
        unquote(name): folder / f"model_ref={name}"
        for name in folder.partitions("model_ref")
    }
    return score_with_onnx_models(with_draft(matches), model_folders, keep=["match_id"])
