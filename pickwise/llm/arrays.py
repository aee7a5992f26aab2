"""Small NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on every input bit."""
    mixed = values.view(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on the argument order."""
    mixed = left.view(np.uint64) * _MIX_MULTIPLIER_1
    mixed ^= mixed >> 29
    mixed += right.view(np.uint64)
    mixed *= _MIX_MULTIPLIER_2
    return mixed.view(np.int64)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal-width buckets, preserving sort order."""
    return (((hashes >> 16) + 2**47) * (n_buckets / 2**48)).astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element in consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's index into them, without sorting the full input."""
    encoded = pc.dictionary_encode(pa.array(values))
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy(zero_copy_only=False)


def group_into_lists(
    group_keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.ListArray]]:
    """Return the distinct group keys and each group's values as parallel lists.

    Spark shuffles one row of lists far more cheaply than one row per element.
    """
    order = np.argsort(group_keys, kind="stable")
    group_keys = group_keys[order]
    starts = np.flatnonzero(run_start_mask(group_keys))
    offsets = np.append(starts, len(order))
    return group_keys[starts], {
        name: lists(offsets, values[order]) for name, values in columns.items()
    }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
