"""Encode batches of texts as token ids, tokenizing each distinct word only once."""

from __future__ import annotations

from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from pickwise.llm.arrays import sizes_to_offsets, lists
from pickwise.llm.words import cut, to_utf8_buffer

_WORDS_PER_CALL = 512
_PUNCTUATION = ".,:;!?"
# Latin or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points from 256 up.
_IS_REMAPPED_BYTE = np.array(
    [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
)
BYTE_TO_CODE_POINT = np.where(
    _IS_REMAPPED_BYTE, 255 + np.cumsum(_IS_REMAPPED_BYTE), np.arange(256)
).astype("<u2")

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TextEncoder:
    """Produces the same ids as running the tokenizer on each full text without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        # Such a tokenizer preserves every byte and never merges a word with trailing whitespace or punctuation.
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(map(_is_safe_for_word_splitting, added_tokens.values()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts produce no tokens."""
        if not self._by_word:
            encodings = [self._ids(text or "") for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encodings), np.uint32
            ), sizes_to_offsets(list(map(len, encodings)))
        words, offsets = _split_with_leading_spaces(texts)
        distinct_words = words.dictionary.cast(pa.large_string())
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, distinct_words, "")
        other_words = pc.if_else(is_plain, "", distinct_words)
        ids = pc.if_else(
            is_plain, self._merge(plain_words), self._split_and_merge(other_words)
        ).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)

    def _merge(self, plain_words: pa.Array) -> pa.ListArray:
        """Pass plain words directly to the tokenizer's model, which takes a quarter of the full pipeline's time."""
        data, offsets = to_utf8_buffer(plain_words)
        remapped_text = (
            BYTE_TO_CODE_POINT[np.frombuffer(data, np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        tokenize = self._tokenizer.model.tokenize
        ids = [
            token.id
            for start, end in pairwise(offsets.tolist())
            for token in tokenize(remapped_text[start:end])
        ]
        return self._by_spelling(np.array(ids, np.uint32), offsets)

    def _split_and_merge(self, words: pa.Array) -> pa.ListArray:
        batches = batched(
            words.filter(pc.not_equal(words, "")).to_pylist(), _WORDS_PER_CALL
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids(list(batch)) for batch in batches), np.uint32
        )
        return self._by_spelling(ids, to_utf8_buffer(words)[1])

    def _by_spelling(self, ids: np.ndarray, byte_offsets: np.ndarray) -> pa.ListArray:
        return lists(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), byte_offsets), ids
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        is_word_list = isinstance(text, list)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_word_list, add_special_tokens=False
        )[0].ids


def _is_safe_for_word_splitting(token: AddedToken) -> bool:
    """Check that an added token can't be split, doesn't strip whitespace and can't occur inside a plain word."""
    has_separator = any(
        character.isspace() or character in _PUNCTUATION for character in token.content
    )
    return not (
        has_separator or token.lstrip or token.rstrip or token.content.isalpha()
    )


def _split_with_leading_spaces(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the dictionary-encoded words and per-text offsets."""
    data, offsets = to_utf8_buffer(texts)
    padded = np.frombuffer(data + bytes(3), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)

    spaces = _find_byte_positions(data, " \n")
    # Don't split after a character that may be whitespace. Non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    spaces = spaces[(padded[spaces - 1] > ord(" ")) & (padded[spaces - 2] != 0xC2)]
    spaces = spaces[(padded[spaces - 3] < 0xE1) | (padded[spaces - 3] > 0xE3)]
    line_starts = spaces[padded[spaces] == ord("\n")] + 1
    punctuation = _find_byte_positions(data, _PUNCTUATION)
    for positions in (
        offsets,
        spaces,
        line_starts[_IS_LETTER[padded[line_starts]]],
        punctuation[_IS_LETTER[padded[punctuation - 1]]],
    ):
        is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary)
    return pc.dictionary_encode(cut(data, boundaries)), np.searchsorted(
        boundaries, offsets
    )


def _find_byte_positions(data: bytes, characters: str) -> np.ndarray:
    return np.flatnonzero(
        np.frombuffer(
            data.translate(bytes(chr(byte) in characters for byte in range(256))), bool
        )
    )
