"""Vectorized word tokenization and n-gram hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from pickwise.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    combine_hashes,
    lists,
    sizes_to_group_ids,
    concat_ranges,
    mix64,
)

# Lookup tables flagging the byte values that count as word characters. Bytes above 127 belong to non-ASCII characters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64).view(
    np.int64
)
_LONG_WORD_BYTES = 32


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, including the end offset. Nulls count as empty."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def cut(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts backed by a single buffer.

    Word i is ``data[starts[i]:ends[i]]``, and text t spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_table: bytes = NON_SPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of bytes flagged in ``word_byte_table``. ``lower`` lowercases ASCII only."""
        data, offsets = to_utf8_buffer(texts)
        is_word_byte = np.frombuffer(
            b"\0" + data.translate(word_byte_table) + b"\0", bool
        )
        prev_is_word = is_word_byte[:-1]
        next_is_word = is_word_byte[1:]
        is_mid_word = prev_is_word & next_is_word
        is_mid_word[offsets] = False
        starts = np.flatnonzero(next_is_word ^ is_mid_word)
        ends = np.flatnonzero(prev_is_word ^ is_mid_word)
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        return cls(
            (data.lower() if lower else data) + bytes(8),
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return sizes_to_group_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def hashes_at(self, indices: np.ndarray) -> np.ndarray:
        return self.hash_spans(self.starts[indices], self.ends[indices])

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute 64-bit hashes of byte spans, deterministic across processes."""
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        sizes = ends - starts
        hashes = combine_hashes(
            sizes, mix64(int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            next_chunks = (
                int64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], mix64(next_chunks))
            pending = pending[remaining_bytes > 8]
        long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
        digests = [
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in long_spans
        ]
        hashes[pending] = np.array(digests, np.uint64).view(np.int64)
        return hashes

    def strings(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        return self._gaps_and_words.take(2 * indices + 1)

    @cached_property
    def _gaps_and_words(self) -> pa.LargeBinaryArray:
        return cut(self.data, np.append(0, np.column_stack([self.starts, self.ends])))

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def runs(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask``, as text-relative ``start`` and exclusive ``end``."""
        indices = np.flatnonzero(mask)
        text_ids = np.searchsorted(self.bounds, indices, "right") - 1
        run_offsets = np.flatnonzero(
            run_start_mask(indices - np.arange(len(indices))) | run_start_mask(text_ids)
        )
        starts = indices[run_offsets] - self.bounds[text_ids[run_offsets]]
        spans = pa.StructArray.from_arrays(
            [starts, starts + np.diff(run_offsets, append=len(indices))],
            ["start", "end"],
        )
        return lists(np.searchsorted(indices[run_offsets], self.bounds), spans)


def compute_ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` hashes, combining two possibly overlapping sub-windows at each step."""
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def shingles(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``size``-word shingle hashes and their per-text offsets. A shorter, non-empty text yields one shingle."""
    padded_starts = words.bounds[:-1] + (size - 1) * np.arange(len(words.counts))
    padded = np.zeros(len(words) + (size - 1) * len(words.counts), np.int64)
    padded[concat_ranges(padded_starts, words.counts)] = words.hashes
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return compute_ngram_hashes(padded, size)[
        concat_ranges(padded_starts, counts)
    ], sizes_to_offsets(counts)


def compute_shingle_sets(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingles``, but sort and deduplicate the hashes within each text."""
    hashes, offsets = shingles(words, size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
