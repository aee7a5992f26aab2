"""Language-agnostic statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pickwise.llm.arrays import run_start_mask
from pickwise.llm.tasks import apply_text_udf
from pickwise.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    compute_shingle_sets,
    to_utf8_buffer,
)

# Each character class is measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
_NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))

STATISTICS = (
    *_CHARACTER_CLASSES,
    "n_words",
    "word_length",
    "line_words",
    "short_word_share",
    "non_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_triple_share",
    "repeated_line_share",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS`` computed over the whole text. All are 0 for a null or empty text."""
    return apply_text_udf(
        text, _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    data, offsets = to_utf8_buffer(texts)
    stats = {}
    for name, characters in _CHARACTER_CLASSES.items():
        class_mask = bytes(chr(byte) in characters for byte in range(256))
        match_positions = np.flatnonzero(
            np.frombuffer(data.translate(class_mask), bool)
        )
        stats[name] = _ratio(
            np.diff(np.searchsorted(match_positions, offsets)), np.diff(offsets)
        )

    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of(texts, _NON_NEWLINE_MASK)
    word_lengths = words.ends - words.starts
    starts_with_alnum = np.frombuffer(LETTERS_AND_DIGITS, bool)[
        np.frombuffer(data, np.uint8)[words.starts]
    ]
    stats |= {
        "n_words": words.counts.astype(float),
        "word_length": _ratio(
            np.bincount(words.owners, word_lengths, len(texts)), words.counts
        ),
        "line_words": _ratio(words.counts, lines.counts),
        "short_word_share": _ratio(words.count_where(word_lengths <= 3), words.counts),
        "non_word_share": _ratio(words.count_where(~starts_with_alnum), words.counts),
        "stutter_share": _ratio(
            words.count_where(
                ~(run_start_mask(words.hashes) | run_start_mask(words.owners))
            ),
            words.counts,
        ),
        "repeated_word_share": _duplicate_ngram_fraction(words, 1),
        "repeated_triple_share": _duplicate_ngram_fraction(words, 3),
        "repeated_line_share": _duplicate_ngram_fraction(lines, 1),
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _duplicate_ngram_fraction(tokens: TokenizedTexts, ngram_size: int) -> np.ndarray:
    ngram_counts = np.maximum(tokens.counts - ngram_size + 1, tokens.counts > 0)
    return _ratio(
        ngram_counts - np.diff(compute_shingle_sets(tokens, ngram_size)[1]),
        ngram_counts,
    )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
