import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pickwise.llm.arrays import hash_to_bucket, mix64
from pickwise.llm.words import (
    TokenizedTexts,
    compute_ngram_hashes,
    compute_shingle_sets,
)
from tests.llm import by_hand

texts = st.lists(
    st.none() | st.text(st.sampled_from("ab A\t\n\x0b\x00\x1cé 😀"), max_size=60),
    max_size=8,
)


def is_one_to_one(hashes, values):
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(derandomize=True, database=None, deadline=None)
@given(texts, st.integers(1, 7))
def test_words_and_shingles_match_python_reference(batch, size):
    words = TokenizedTexts.of(
        pa.array(["cut off", *batch], pa.string())[1:], lower=True
    )
    expected = [
        by_hand.split_on_whitespace(by_hand.ascii_lower(text)) for text in batch
    ]
    all_words = [word for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words))).to_pylist() == [
        word.encode() for word in all_words
    ]
    assert is_one_to_one(
        compute_ngram_hashes(words.hashes, size).tolist(),
        by_hand.ngrams(all_words, size),
    )
    assert np.diff(compute_shingle_sets(words, size)[1]).tolist() == [
        len(by_hand.shingle_set(text, size)) for text in batch
    ]


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
        for char in "ab\0"
    ]
    assert is_one_to_one(
        TokenizedTexts.of(pa.array([" ".join(variants)])).hashes.tolist(), variants
    )


def test_bucketing_preserves_hash_order_across_int64_range():
    hashes = np.sort(np.append(mix64(np.arange(5000)), [-(2**63), 2**63 - 1]))
    for n_buckets in (1, 7, 211):
        buckets = hash_to_bucket(hashes, n_buckets)
        assert (np.diff(buckets) >= 0).all() and set(buckets.tolist()) == set(
            range(n_buckets)
        )
