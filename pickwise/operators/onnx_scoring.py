"""Batch inference with ONNX models exported by this library or other tools. Executors need ``onnxruntime``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from pickwise.functions.teams import is_scorable
from pickwise.game import NUM_HEROES
from pickwise.model.arrays import to_draft_matrix, apply_in_chunks
from pickwise.model.onnx_file import PROBABILITY_OUTPUT
from pickwise.sources.folders import Folder

MODEL_FILE = "model.onnx"

# Maximum number of models a task loads at once; additional models require another pass over the data.
MODELS_PER_PASS = 32

# Maximum size of a model file to broadcast.
MAX_MODEL_BYTES = 128 * 2**20


def with_onnx_probability(
    drafts: DataFrame,
    path: str,
    output: str = PROBABILITY_OUTPUT,
    num_heroes: int = NUM_HEROES,
) -> DataFrame:
    """Add the ``win_probability`` predicted by the model at ``path``, or null if the draft is not scorable.

    The model takes one int32 matrix with a row of ten hero ids per draft, and its ``output`` has one value per row.
    """
    broadcast_model = drafts.sparkSession.sparkContext.broadcast(
        _read_model(drafts.sparkSession, path)
    )

    @arrow_udf("double")
    def score_drafts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_scorer(broadcast_model.value, output), batches)

    return drafts.withColumn(
        "win_probability", score_drafts(_scorable_draft_or_null(num_heroes))
    )


def score_with_onnx_models(
    drafts: DataFrame,
    models: Mapping[str, Folder],
    keep: Sequence[str],
    num_heroes: int = NUM_HEROES,
) -> DataFrame:
    """Score each draft with every model, returning ``model_ref``, the ``keep`` columns and ``win_probability``.

    Probabilities are computed as in ``with_onnx_probability``. Tasks read each model file directly from its folder,
    so the files are neither collected nor broadcast.
    """

    def score_batches(
        model_group: Sequence[tuple[str, Folder]], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        scorers = {
            model_ref: _build_scorer(folder.open(MODEL_FILE).read(), PROBABILITY_OUTPUT)
            for model_ref, folder in model_group
        }
        for batch in batches:
            for model_ref, scorer in scorers.items():
                output_batch = batch.select(keep).add_column(
                    0, "model_ref", pa.repeat(model_ref, len(batch))
                )
                yield output_batch.append_column(
                    "win_probability", scorer(batch["draft"])
                )

    schema = drafts.selectExpr(
        "string(null) AS model_ref", *keep, "double(null) AS win_probability"
    ).schema
    input_df = drafts.select(*keep, _scorable_draft_or_null(num_heroes).alias("draft"))
    model_groups = list(batched(models.items(), MODELS_PER_PASS)) or [()]
    return reduce(
        DataFrame.union,
        (
            input_df.mapInArrow(partial(score_batches, group), schema)
            for group in model_groups
        ),
    )


def _scorable_draft_or_null(num_heroes: int) -> Column:
    return when(is_scorable(col("draft"), num_heroes), col("draft"))


def _build_scorer(model: bytes, output: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps drafts to the model's ``output``, preserving nulls."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )
    (model_input,) = session.get_inputs()

    def score_chunk(chunk: np.ndarray) -> np.ndarray:
        return session.run([output], {model_input.name: chunk})[0].reshape(len(chunk))

    def score(drafts: pa.Array) -> pa.Array:
        null_mask = drafts.is_null().to_numpy(zero_copy_only=False)
        probabilities = np.zeros(len(drafts))
        if not null_mask.all():
            probabilities[~null_mask] = apply_in_chunks(
                score_chunk, to_draft_matrix(drafts)
            )
        return pa.array(probabilities, mask=null_mask)

    return score


def _read_model(spark: SparkSession, path: str) -> bytes:
    files = (
        spark.read.format("binaryFile")
        .load(str(path))
        .where(col("length") <= MAX_MODEL_BYTES)
        .head(2)
    )
    if len(files) != 1:
        raise ValueError(
            f"{path} must be one model file of at most {MAX_MODEL_BYTES} bytes"
        )
    return bytes(files[0]["content"])
