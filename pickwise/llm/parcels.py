"""Encode small-integer columns as compressed binary payloads, for stages that shuffle per-token data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from pickwise.llm.arrays import sizes_to_offsets, run_start_mask

_SMALL_PAYLOAD_SIZE = 500
_CACHED_ENTRIES = 2**15


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers in ascending order and return them with their original indices.

    Sorting values is several times faster than argsort, so the indices are packed into the low bits when they fit.
    """
    index_bits = len(keys).bit_length()
    key_bits = int(keys.max(initial=0)).bit_length()
    if index_bits + key_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.uint32 if index_bits + key_bits <= 32 else np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=packed.dtype)
    packed.sort()
    return (packed >> index_bits).astype(np.int64), (
        packed & (2**index_bits - 1)
    ).astype(np.int64)


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by destination, the distinct destinations, and their offsets in that order."""
    sorted_destinations, order = sort_with_indices(destinations)
    starts = np.flatnonzero(run_start_mask(sorted_destinations))
    return (
        order,
        sorted_destinations[starts],
        np.append(starts, len(sorted_destinations)),
    )


def restore_request_order(
    responses: np.ndarray, destinations: np.ndarray
) -> np.ndarray:
    """Reorder responses sorted by destination to match the order of the requests sent to ``destinations``."""
    restored = np.empty_like(responses)
    restored[group_by_destination(destinations)[0]] = responses
    return restored


def floats_to_bits(values: np.ndarray) -> np.ndarray:
    """Round floats to single precision and reinterpret them as uint32."""
    return values.astype(np.float32).view(np.uint32)


def bits_to_floats(bits: np.ndarray) -> np.ndarray:
    return bits.view(np.float32).astype(float)


@dataclass(frozen=True)
class PayloadLayout:
    """Binary layout for non-negative integer columns with the given ``widths`` in bytes.

    Each column is stored as byte planes (all first bytes, then all second bytes, and so on), so the high bytes
    compress to almost nothing.
    """

    widths: Sequence[int]

    def pack(self, columns: Sequence[np.ndarray], offsets: np.ndarray) -> pa.Array:
        """Encode the rows between each pair of consecutive offsets as one compressed payload."""
        planes = np.zeros((sum(self.widths), offsets[-1]), np.uint8)
        compress = zstandard.ZstdCompressor(1).compress
        for column, (plane_start, plane_end) in zip(
            columns, pairwise(sizes_to_offsets(self.widths)), strict=True
        ):
            for plane, source in zip(
                planes[plane_start:plane_end],
                _byte_planes(np.ascontiguousarray(column)),
            ):
                plane[:] = source
        # Compress each byte plane as a separate frame, unless the payload is too small to benefit.
        parts = (planes[:, start:end] for start, end in pairwise(offsets.tolist()))
        frame_groups = (
            part if part.shape[1] > _SMALL_PAYLOAD_SIZE else [part.tobytes()]
            for part in parts
        )
        return pa.array(
            [b"".join(map(compress, frames)) for frames in frame_groups], pa.binary()
        )

    def post(
        self, destinations: np.ndarray, columns: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the sorted distinct destinations and one payload for each, preserving row order within a payload."""
        order, distinct, offsets = group_by_destination(destinations)
        return distinct, self.pack([column.take(order) for column in columns], offsets)

    def unpack(
        self, payloads: pa.Array | pa.ChunkedArray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Decode payloads into columns (32-bit where the width allows) and the row offsets of the payloads."""
        decoder = zstandard.ZstdDecompressor()
        n_planes = sum(self.widths)
        buffers = (
            decoder.stream_reader(payload.as_buffer(), read_across_frames=True).read()
            for payload in payloads
        )
        parts = [
            np.frombuffer(buffer, np.uint8).reshape(n_planes, -1) for buffer in buffers
        ]
        planes = np.concatenate([np.empty((n_planes, 0), np.uint8), *parts], axis=1)
        columns = [
            np.zeros(planes.shape[1], np.uint32 if width <= 4 else np.int64)
            for width in self.widths
        ]
        for column, (plane_start, plane_end) in zip(
            columns, pairwise(sizes_to_offsets(self.widths))
        ):
            for start in range(0, len(column), _CACHED_ENTRIES):
                chunk = column[start : start + _CACHED_ENTRIES]
                for plane in reversed(
                    planes[plane_start:plane_end, start : start + _CACHED_ENTRIES]
                ):
                    chunk <<= 8
                    chunk |= plane
        return columns, sizes_to_offsets([part.shape[1] for part in parts])


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a view with one row per byte position, least significant byte first."""
    return column.view(np.uint8).reshape(-1, column.itemsize).T
