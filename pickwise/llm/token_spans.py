"""Byte-exact token end offsets for a byte-level tokenizer and a SentencePiece tokenizer.

Both libraries report spans aligned to whole characters, which serve as coarse boundaries. If a token ends inside a
character, as a byte-fallback piece may, its end offset is the previous boundary plus the bytes decoded since then.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pickwise.llm.arrays import sizes_to_offsets
from pickwise.llm.tokens import BYTE_TO_CODE_POINT
from pickwise.llm.words import cut, to_utf8_buffer

_SENTENCEPIECE_SPACE = "▁"
# Covers everything a SentencePiece model may normalise: repeated spaces, control and compatibility characters.
_NORMALISATION_PROBE = "  A\tb\n  ﬁＡ "
_WORDS_PER_CALL = 64


class TokenSpans(NamedTuple):
    """Token ``ids`` and byte ``ends`` for consecutive words. The tokens of word i start at ``bounds[i]``.

    ``is_exact`` flags the words whose tokens decode to exactly the original bytes.
    """

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    is_exact: np.ndarray


class TokenizerPair(NamedTuple):
    """Tokenizers A and B, with the decoded bytes of each token id.

    ``by_word`` is true if neither merges a space or newline with a preceding visible character. Each word's tokens
    are then independent of its context.
    """

    a: Tokenizer
    b: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    by_word: bool

    @classmethod
    def load(
        cls, a_file: str | None = None, b_file: str | None = None
    ) -> TokenizerPair:
        """Load a byte-level ``tokenizers`` file and a SentencePiece model, by default from ``TOKENIZER_DIR``."""
        config = json.loads(
            Path(
                a_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
            ).read_bytes()
        )
        b = SentencePieceProcessor(
            model_file=str(
                b_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
            )
        )
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or b.normalize("x") != f"{_SENTENCEPIECE_SPACE}x"
        ):
            raise ValueError(
                "tokenizer A must be byte-level, and B must put a space before its text"
            )
        # Disable the post-processor, which would trim spaces from the offsets.
        a = Tokenizer.from_str(
            json.dumps(
                config | {"post_processor": None, "truncation": None, "padding": None}
            )
        )

        code_point_to_byte = {
            int(code_point): byte for byte, code_point in enumerate(BYTE_TO_CODE_POINT)
        }
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        entries = enumerate(map(a.id_to_token, range(a.get_vocab_size())))
        a_bytes = [
            added_tokens.get(token_id)
            or entry.translate(code_point_to_byte).encode("latin-1")
            for token_id, entry in entries
        ]
        pieces = b.id_to_piece(list(range(len(b))))
        b_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if b.is_byte(token_id)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(token["special"] for token in config["added_tokens"])
            and b.normalize(_NORMALISATION_PROBE)
            == f" {_NORMALISATION_PROBE}".replace(" ", _SENTENCEPIECE_SPACE)
            and not any(
                re.search(f"[^{_SENTENCEPIECE_SPACE}]{_SENTENCEPIECE_SPACE}|\n", piece)
                for piece in pieces
            )
        )
        return cls(
            a,
            b,
            pa.array(a_bytes, pa.large_binary()),
            pa.array(b_bytes, pa.large_binary()),
            by_word,
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split space-prefixed texts at boundaries both tokenizers guarantee. Return the words and per-text offsets."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_utf8_buffer(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            byte_values = np.frombuffer(data, np.uint8)
            separators = np.flatnonzero(
                (byte_values == ord(" ")) | (byte_values == ord("\n"))
            )
            is_boundary[separators[~_may_follow_space(data, separators)]] = True
            # B would treat a lone space as empty text and emit no token for it.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cut(data, boundaries), np.searchsorted(boundaries, offsets)

    def spans(self, words: pa.Array) -> tuple[TokenSpans, TokenSpans]:
        """Tokenize ``words`` with both A and B, batching many words into each tokenizer call."""
        data, offsets = to_utf8_buffer(words)
        is_batch_start = _may_follow_space(data, offsets)
        is_batch_start[:: _WORDS_PER_CALL if self.by_word else 1] = is_batch_start[
            -1
        ] = True
        batch_offsets = offsets[is_batch_start]
        texts = [
            data[start:end].decode() for start, end in pairwise(batch_offsets.tolist())
        ]
        # This setting is lost when the tokenizer is serialized to an executor.
        self.a.encode_special_tokens = True

        char_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        (ids, begins, ends), counts = _concat_token_spans(
            self._character_spans,
            texts,
            np.searchsorted(char_offsets, batch_offsets[:-1]),
        )
        is_boundary = np.append(begins[1:], len(char_offsets)) >= ends
        a_ends = _refine_token_ends(
            self.a_bytes.take(ids),
            char_offsets[ends],
            is_boundary,
            batch_offsets,
            counts,
        )
        a_spans = _build_verified_spans(ids, self.a_bytes, a_ends, data, offsets)

        (ids, begins, ends), counts = _concat_token_spans(
            self._piece_spans, texts, batch_offsets[:-1]
        )
        b_ends = _refine_token_ends(
            self.b_bytes.take(ids), ends, ends > begins, batch_offsets, counts
        )
        return a_spans, _build_verified_spans(ids, self.b_bytes, b_ends, data, offsets)

    def _character_spans(self, text: str) -> list[tuple[int, int, int]]:
        """Return A's token ids with their character spans. Spans overlap when tokens share a character."""
        encoding = self.a.encode(text, add_special_tokens=False)
        return [
            (token_id, begin, end)
            for token_id, (begin, end) in zip(encoding.ids, encoding.offsets)
        ]

    def _piece_spans(self, text: str) -> list[tuple[int, int, int]]:
        """Return B's token ids with byte spans. If pieces share a character, the last spans it and the rest are empty.

        B adds its own leading space. If the text starts with a newline, that space is spurious and is dropped.
        """
        prefix_len = int(text[0] == " ")
        pieces = self.b.encode_as_proto(text[prefix_len:]).pieces
        return [
            (piece.id, piece.begin + prefix_len, piece.end + prefix_len)
            for piece in pieces[1 - prefix_len :]
        ]


def _may_follow_space(data: bytes, positions: np.ndarray) -> np.ndarray:
    """Flag positions that may follow whitespace. Non-ASCII whitespace starts with byte C2, E1, E2 or E3."""
    padded = np.frombuffer(bytes(3) + data, np.uint8)
    return (
        (padded[positions + 2] <= ord(" "))
        | (padded[positions + 1] == 0xC2)
        | np.isin(padded[positions], [0xE1, 0xE2, 0xE3])
    )


def _concat_token_spans(
    get_spans: Callable[[str], list], texts: list[str], starts: np.ndarray
) -> tuple[tuple, np.ndarray]:
    """Return concatenated ids, begins and ends, with spans shifted by ``starts``, and the token count per text."""
    # If the tokenizer drops a text entirely, use a placeholder token that won't decode to that text.
    spans = [get_spans(text) or [(0, 0, 0)] for text in texts]
    counts = np.array(list(map(len, spans)), np.int64)
    ids, begins, ends = (
        np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64)
        .reshape(-1, 3)
        .T
    )
    shifts = np.repeat(starts, counts)
    return (ids.astype(np.int32), begins + shifts, ends + shifts), counts


def _refine_token_ends(
    token_bytes: pa.Array,
    coarse_ends: np.ndarray,
    is_boundary: np.ndarray,
    batch_offsets: np.ndarray,
    counts: np.ndarray,
):
    """Return each token's end: its coarse end if on a boundary, else the last boundary plus the bytes decoded since."""
    last_indices = np.cumsum(counts) - 1
    coarse_ends[last_indices], is_boundary[last_indices] = batch_offsets[1:], True
    decoded_offsets = sizes_to_offsets(pc.binary_length(token_bytes).to_numpy())
    last_boundary = np.maximum.accumulate(
        np.where(is_boundary, np.arange(1, len(coarse_ends) + 1), 0)
    )
    ends = (
        np.append(0, coarse_ends)[last_boundary]
        + decoded_offsets[1:]
        - decoded_offsets[last_boundary]
    )
    return np.maximum.accumulate(np.minimum(ends, np.repeat(batch_offsets[1:], counts)))


def _build_verified_spans(
    ids: np.ndarray,
    vocabulary: pa.Array,
    ends: np.ndarray,
    data: bytes,
    offsets: np.ndarray,
) -> TokenSpans:
    """Assign tokens to the words delimited by ``offsets``, and verify each token against the bytes in its span."""
    token_offsets = np.append(0, ends)
    bounds = np.searchsorted(ends, offsets, "right")
    cum_mismatches = sizes_to_offsets(
        pc.not_equal(vocabulary.take(ids), cut(data, token_offsets)).to_numpy(
            zero_copy_only=False
        )
    )
    is_aligned = token_offsets[bounds] == offsets
    return TokenSpans(
        ids,
        ends,
        bounds,
        (np.diff(cum_mismatches[bounds]) == 0) & is_aligned[:-1] & is_aligned[1:],
    )
