"""Vectorized conversion of fixed-width lists between Arrow and numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pickwise.game import DRAFT_SIZE

OPEN_SLOT = -1

# Drafts per network call, kept small enough for intermediate values to fit in a core's cache.
DRAFTS_PER_CHUNK = 128


def retain_freed_memory() -> None:
    """Make the allocator reuse memory from temporary arrays, cutting network runtime by about 25%.

    The C allocator returns freed memory to the OS, causing page faults on the next chunk, unless a larger block has
    been freed before. The block allocated here is never accessed, so it costs nothing.
    """
    np.empty(30 * 2**20, np.uint8)


def to_draft_matrix(drafts: pa.Array) -> np.ndarray:
    """Convert non-null drafts to a matrix with one row per draft, replacing null slots with OPEN_SLOT."""
    return drafts.flatten().fill_null(OPEN_SLOT).to_numpy().reshape(-1, DRAFT_SIZE)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def apply_in_chunks(
    func: Callable[[np.ndarray], np.ndarray], drafts: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to chunks of drafts and concatenate the results. ``func`` must return one entry per draft."""
    starts = range(0, max(len(drafts), 1), DRAFTS_PER_CHUNK)
    return np.concatenate(
        [func(drafts[start : start + DRAFTS_PER_CHUNK]) for start in starts]
    )
