"""Batch inference on the scorable drafts in a ``draft`` column.

Each task receives the weights and runs matrix operations on whole Arrow batches. A draft's ten slots stay in one
row, so no network layer needs a join or a shuffle. Even simple vector sums and means use this path, because Spark
array expressions take from about twice to over ten times as long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, count_if, lit, when

from pickwise.functions import teams
from pickwise.game import SIDES, TEAM_SIZE
from pickwise.model.advice import odds
from pickwise.model.arrays import DRAFTS_PER_CHUNK, to_draft_matrix, to_list_array
from pickwise.model.network import Network, neighbor_weights
from pickwise.operators.matches import with_draft
from pickwise.operators.predictions import BINS, histogram
from pickwise.sources.registry import ModelRegistry
from pickwise.sources.shelf import ModelLoader


def with_win_probability(
    drafts: DataFrame, network: Network, both_sides: bool = False
) -> DataFrame:
    """Add ``win_probability``, which is null if the draft is not scorable.

    ``both_sides`` also adds ``swapped_probability``, with the teams swapped; the graph stack is run only once.
    """
    scored = drafts.withColumn(
        "_odds", win_probability_struct(drafts, col("draft"), network, both_sides)
    )
    return scored.select(*drafts.columns, "_odds.*")


def win_probability_struct(
    df: DataFrame, draft: Column, network: Network, both_sides: bool = False
) -> Column:
    """Return a struct of the columns that ``with_win_probability`` adds, for any ``draft`` expression over ``df``."""
    get_network = _broadcast_network(df, network)
    score_udf = arrow_udf(
        lambda batch: _odds(get_network(), batch, both_sides),
        _probability_schema(both_sides),
    )
    return score_udf(
        when(teams.is_scorable(draft, network.architecture.num_heroes), draft)
    )


def score_with_all_models(
    drafts: DataFrame,
    model_loader: ModelLoader,
    keep: Sequence[str] = (),
    both_sides: bool = False,
) -> DataFrame:
    """Score each valid draft with every model in a single pass.

    Returns the ``keep`` columns, ``model_ref`` and the columns that ``with_win_probability`` adds.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_ref in model_loader.architectures:
                output_batch = batch.select(keep).append_column(
                    "model_ref", pa.repeat(model_ref, len(batch))
                )
                yield output_batch.append_column(
                    "_odds", _odds(model_loader[model_ref], batch["draft"], both_sides)
                )

    output_cols = lit(None).cast("string").alias("model_ref"), lit(None).cast(
        _probability_schema(both_sides)
    ).alias("_odds")
    scored = drafts.select(*keep, "draft").mapInArrow(
        score_batches, drafts.select(*keep, *output_cols).schema
    )
    return scored.select(*keep, "model_ref", "_odds.*")


def output_histograms(
    scored: DataFrame, bins: int = BINS, low: float = 0, high: float = 1
) -> DataFrame:
    """Count ``outputs`` per ``model_ref`` and ``split`` in ``bins`` equal-width bins from ``low`` to ``high``."""
    return histogram(scored, ["model_ref", "split"], bins, low, high).withColumnRenamed(
        "predictions", "outputs"
    )


def compute_match_scores(matches: DataFrame, network: Network) -> DataFrame:
    """Return radiant's win probability for every match, or null if it has no scorable draft."""
    return with_win_probability(with_draft(matches), network).select(
        "match_id", "win_probability"
    )


def compute_side_bias(
    drafts: DataFrame, registry: ModelRegistry, tolerance: float = 0.01
) -> DataFrame:
    """Compute each saved model's mean original and swapped probabilities and count drafts where they don't sum to 1."""
    original = col("win_probability")
    swapped = col("swapped_probability")
    bias_stats = (
        score_with_all_models(drafts, registry.shelf(), both_sides=True)
        .groupBy("model_ref")
        .agg(
            count(original).alias("matches"),
            avg(original).alias("mean_probability"),
            avg(swapped).alias("mean_swapped"),
            count_if(F.abs(original + swapped - 1) > tolerance).alias("side_dependent"),
        )
    )
    models = registry.table("saved_models").select("model_ref", "is_symmetric")
    return models.join(bias_stats, "model_ref", "left").fillna(
        0, ["matches", "side_dependent"]
    )


def team_differences(drafts: DataFrame, network: Network) -> DataFrame:
    """Compute the sum of radiant's hero embeddings minus the sum of dire's for each match."""

    def compute_difference(network: Network, chunk: np.ndarray) -> list[np.ndarray]:
        embeddings = network.tensors["embedding"][chunk.T]
        return [
            embeddings[:TEAM_SIZE].sum(axis=0, keepdims=True)
            - embeddings[TEAM_SIZE:].sum(axis=0, keepdims=True)
        ]

    return _explode_vectors(
        drafts, network, compute_difference, "part", ["difference"]
    ).drop("part")


def neighbor_means(drafts: DataFrame, network: Network) -> DataFrame:
    """Compute the mean hero embedding of each pick's four teammates and of its five opponents."""

    def compute_means(network: Network, chunk: np.ndarray) -> list[np.ndarray]:
        embeddings = network.tensors["embedding"][chunk.T]
        return [
            np.tensordot(neighbor_weights(edge_type), embeddings, axes=1)
            for edge_type in ("teammate", "opponent")
        ]

    return _explode_vectors(
        drafts, network, compute_means, "slot", ["teammate_mean", "opponent_mean"]
    )


def slot_features(drafts: DataFrame, network: Network, num_blocks: int) -> DataFrame:
    """Compute each pick's ``features`` after the network's first ``num_blocks`` graph blocks."""
    return _explode_vectors(
        drafts,
        network,
        lambda network, chunk: [network.slot_vectors(chunk, num_blocks)],
        "slot",
        ["features"],
    )


def team_vectors(drafts: DataFrame, network: Network) -> DataFrame:
    """Compute the team vector after the full graph stack for each match and side."""
    vectors = _explode_vectors(
        drafts,
        network,
        lambda network, chunk: [network.team_vectors(chunk)],
        "side",
        ["team_vector"],
    )
    return vectors.withColumn("side", lit(list(SIDES))[col("side")])


def _broadcast_network(df: DataFrame, network: Network) -> Callable[[], Network]:
    """Broadcast the weights and return a function that rebuilds the network in double precision on executors."""
    architecture = network.architecture
    parameters = df.sparkSession.sparkContext.broadcast(network.parameters)
    return lambda: Network(architecture, parameters.value.astype(np.float64))


def _probability_column_names(both_sides: bool) -> list[str]:
    return (
        ["win_probability", "swapped_probability"]
        if both_sides
        else ["win_probability"]
    )


def _probability_schema(both_sides: bool) -> str:
    return f"struct<{', '.join(f'{name} double' for name in _probability_column_names(both_sides))}>"


def _odds(network: Network, drafts: pa.Array, both_sides: bool) -> pa.StructArray:
    """Return each draft's win probabilities, or nulls if the draft is null or has an out-of-vocabulary hero id."""
    matrix = to_draft_matrix(drafts)
    field_names = _probability_column_names(both_sides)
    in_vocabulary = ((matrix >= 0) & (matrix < network.architecture.num_heroes)).all(
        axis=1
    )
    null_mask = drafts.is_null().to_numpy(zero_copy_only=False)
    null_mask[~null_mask] = ~in_vocabulary
    probabilities = np.zeros((len(drafts), len(field_names)))
    probabilities[~null_mask] = odds(network, matrix[in_vocabulary], both_sides)
    return pa.StructArray.from_arrays(
        [pa.array(column, mask=null_mask) for column in probabilities.T], field_names
    )


def _explode_vectors(
    drafts: DataFrame,
    network: Network,
    compute: Callable[[Network, np.ndarray], list[np.ndarray]],
    index_col: str,
    vector_cols: Sequence[str],
) -> DataFrame:
    """Explode the (parts, drafts, width) arrays returned by ``compute`` into rows keyed by match_id and ``index_col``.

    Each match's rows are contiguous, so repeated values compress well on write.
    """
    get_network = _broadcast_network(drafts, network)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        float64_network = get_network()
        for batch in batches:
            match_ids = batch["match_id"].to_numpy()
            matrix = to_draft_matrix(batch["draft"])
            for start in range(0, len(matrix), DRAFTS_PER_CHUNK):
                chunk = slice(start, start + DRAFTS_PER_CHUNK)
                arrays = compute(float64_network, matrix[chunk])
                num_parts, num_drafts, width = arrays[0].shape
                keys = [
                    match_ids[chunk].repeat(num_parts),
                    np.tile(np.arange(num_parts, dtype=np.int32), num_drafts),
                ]
                vectors = [
                    to_list_array(array.swapaxes(0, 1).reshape(-1, width))
                    for array in arrays
                ]
                yield pa.record_batch(
                    [*keys, *vectors], names=["match_id", index_col, *vector_cols]
                )

    schema = ", ".join(
        [
            "match_id bigint",
            f"{index_col} int",
            *(f"{name} array<double>" for name in vector_cols),
        ]
    )
    return drafts.select("match_id", "draft").mapInArrow(explode_batches, schema)
