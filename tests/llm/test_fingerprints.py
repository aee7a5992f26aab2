import numpy as np
from pyspark.sql.functions import col

from pickwise.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    cluster_by_fingerprint,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import by_hand
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    generate_text,
)


def compute_similarities(spark, pairs):
    pairs_df = make_df(spark, pairs, "one string, other string")
    return [
        value
        for (value,) in collect_tuples(
            pairs_df.select(
                fingerprint_similarity(
                    *(fingerprint(col(name)) for name in ("one", "other"))
                )
            )
        )
    ]


def test_edge_case_fingerprints_match_iff_shingles_match(spark):
    fingerprints = [
        value
        for (value,) in collect_tuples(
            make_df(spark, EDGE_CASE_ROWS).select(fingerprint(col("text")))
        )
    ]
    shingle_sets = [
        frozenset(by_hand.shingle_set(text, 5)) for _, text in EDGE_CASE_ROWS
    ]
    assert (
        len(set(fingerprints))
        == len(set(shingle_sets))
        == len(set(zip(fingerprints, shingle_sets)))
    )
    assert list(map(len, fingerprints)) == [
        500 if shingles else 0 for shingles in shingle_sets
    ]


def test_similarity_is_unbiased_jaccard_estimate(spark):
    pairs = [
        (
            generate_text(300, seed),
            replace_random_words(generate_text(300, seed), seed % 60, seed),
        )
        for seed in range(240)
    ]
    shingle_sets = [[by_hand.shingle_set(text, 5) for text in pair] for pair in pairs]
    errors = np.subtract(
        compute_similarities(spark, pairs),
        [len(left & right) / len(left | right) for left, right in shingle_sets],
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05


def test_similarity_handles_empty_and_null_fingerprints(spark):
    assert compute_similarities(
        spark, [(None, ""), (" ", "word"), ("word", None), ("word", "WORD")]
    ) == [1, 0, 0, 1]
    fingerprints_df = make_df(
        spark,
        [(None, None), (None, "00ff"), ("00ff", "00ff00ff")],
        "one string, other string",
    )
    assert collect_tuples(
        fingerprints_df.select(fingerprint_similarity(col("one"), col("other")))
    ) == [(1,), (0,), (0,)]


def test_band_join_clusters_match_reference(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, replace_random_words(generate_text(200, seed % 5), seed % 8, seed))
        for seed in range(80)
    ]
    assert_same_rows(
        collect_tuples(cluster_by_fingerprint(make_df(spark, rows))),
        by_hand.groups(rows, 5),
    )


def test_empty_input_returns_no_fingerprints_or_clusters(spark):
    assert collect_tuples(make_df(spark, []).select(fingerprint(col("text")))) == []
    assert collect_tuples(cluster_by_fingerprint(make_df(spark, []))) == []
