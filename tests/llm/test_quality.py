import math
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from pickwise.llm import queries
from pickwise.llm.arrays import sigmoid
from pickwise.llm.quality import fit_quality_rules, with_quality
from pickwise.llm.rules import evaluate_rule, fit_rules, lasso_logistic
from pickwise.llm.text_statistics import STATISTICS, text_statistics
from tests.helpers import collect_dicts, read_table_rows, collect_tuples
from tests.llm import by_hand
from tests.llm.samples import EDGE_CASE_ROWS, make_df, generate_text, write_tables

LABELS_SCHEMA = "doc_id bigint, label int"
HIGH_QUALITY = [(100 + i, generate_text(20 + 5 * i, i)) for i in range(40)]
LOW_QUALITY = [
    (200 + i, generate_text(20 + 9 * i, i).replace(" ", "$$$ ")) for i in range(20)
]
LABEL_ROWS = [(doc_id, int(doc_id < 200)) for doc_id, _ in HIGH_QUALITY + LOW_QUALITY]


def reference_statistics(text):
    def ratio(count, items):
        return count / max(len(items), 1)

    def duplicate_ngram_ratio(items, n):
        ngrams = by_hand.ngrams(items, min(n, len(items))) if items else []
        return ratio(len(ngrams) - len(set(ngrams)), ngrams)

    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    patterns = [
        rb"[A-Z]",
        rb"[0-9]",
        rb"\s",
        rb"[.,;:]",
        rb"[!?]",
        rb"[#$%&*+/<=>@\[\\\]^_`{|}~]",
    ]
    values = [ratio(len(re.findall(pattern, data)), data) for pattern in patterns] + [
        len(words),
        ratio(sum(map(len, words)), words),
        ratio(len(words), lines),
        ratio(sum(len(word) <= 3 for word in words), words),
        ratio(sum(word[0] < 128 and not word[:1].isalnum() for word in words), words),
        ratio(sum(prev == curr for prev, curr in pairwise(words)), words),
        duplicate_ngram_ratio(words, 1),
        duplicate_ngram_ratio(words, 3),
        duplicate_ngram_ratio(lines, 1),
    ]
    return dict(zip(STATISTICS, values, strict=True))


def test_scores_match_reference_including_edge_cases(spark):
    rows = HIGH_QUALITY + LOW_QUALITY + EDGE_CASE_ROWS
    rules = fit_quality_rules(
        make_df(spark, rows), make_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    )
    scored = with_quality(make_df(spark, rows), rules).select(
        "text", "quality", text_statistics(col("text"))
    )
    assert rules.weights and scored.count() == len(rows)
    for text, score, actual in collect_tuples(scored):
        expected = reference_statistics(text)
        active_weights = [
            weight
            for rule, weight in rules.weights.items()
            if all(
                (expected[condition.feature] > condition.threshold) == condition.above
                for condition in rule
            )
        ]
        assert actual == pytest.approx(expected)
        assert score == pytest.approx(
            1 / (1 + math.exp(-rules.intercept - sum(active_weights)))
        )


def test_statistics_for_short_null_and_empty_text(spark):
    docs = make_df(spark, [(1, "Go go go 42!\n# a\n# a"), (2, None), (3, "")])
    actual = dict(collect_tuples(docs.select("doc_id", text_statistics(col("text")))))
    assert actual[2] == actual[3] == dict.fromkeys(STATISTICS, 0)
    expected = [
        1 / 20,
        2 / 20,
        7 / 20,
        0,
        1 / 20,
        2 / 20,
        8,
        13 / 8,
        8 / 3,
        1,
        2 / 8,
        1 / 8,
        3 / 8,
        0,
        1 / 3,
    ]
    assert list(actual[1].values()) == pytest.approx(expected)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    activations = rng.random((2000, 10)) < 0.3
    labels = (
        rng.random(2000) < sigmoid(3.0 * activations[:, 0] - 2.0 * activations[:, 1])
    ).astype(float)
    coefficients = lasso_logistic(activations, labels, penalty=0.02)
    residuals = sigmoid(coefficients[0] + activations @ coefficients[1:]) - labels
    gradient = residuals @ activations / 2000
    assert np.flatnonzero(coefficients[1:]).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.02, 0.02], abs=1e-6
    )
    assert (np.abs(gradient[2:]) <= 0.02).all()


def test_learns_conjunction_with_few_rules_and_spark_scores_match_numpy(spark):
    columns = np.random.default_rng(2).random((4, 1500))
    labels = ((columns[0] > 0.4) & (columns[1] <= 0.7)).astype(float)
    rules = fit_rules(dict(zip("abcd", columns[:, :1000])), labels[:1000])
    assert (
        len(rules.weights) < 12
        and any(len(rule) > 1 for rule in rules.weights)
        and " and " in str(rules)
    )

    held_out = dict(zip("abcd", columns[:, 1000:]))
    expected = sigmoid(
        rules.intercept
        + sum(
            weight * evaluate_rule(rule, held_out)
            for rule, weight in rules.weights.items()
        )
    )
    df = spark.createDataFrame(columns[:, 1000:].T.tolist(), list("abcd"))
    assert [
        score
        for (score,) in collect_tuples(df.select(rules.probability(struct(*"abcd"))))
    ] == pytest.approx(expected)
    assert ((expected > 0.5) == labels[1000:]).mean() > 0.98


def test_handles_edge_case_rows_and_labels_and_preserves_columns(spark):
    docs = make_df(spark, HIGH_QUALITY + LOW_QUALITY + EDGE_CASE_ROWS)
    labels = make_df(
        spark,
        LABEL_ROWS + [(None, 1), (4, None), (10, 0), (10, 1), (999, 0)],
        LABELS_SCHEMA,
    )
    rules = fit_quality_rules(docs, labels)
    assert rules == fit_quality_rules(
        docs.union(docs).repartition(5), labels.union(labels)
    )

    scored = with_quality(docs, rules, "label")
    scores = dict(collect_tuples(scored.select("doc_id", "label")))
    assert scored.columns == docs.columns and scored.count() == docs.count()
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1] == scores[2]
    assert all(round(scores[doc_id]) == label for doc_id, label in LABEL_ROWS)


def test_learns_no_rules_from_empty_or_single_class_data(spark):
    empty_model = fit_quality_rules(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_tuples(
        with_quality(make_df(spark, [(1, None)]), empty_model).select("quality")
    ) == [(0.5,)]
    assert collect_tuples(with_quality(make_df(spark, []), empty_model)) == []
    single_class_model = fit_quality_rules(
        make_df(spark, HIGH_QUALITY),
        make_df(spark, LABEL_ROWS, LABELS_SCHEMA),
        max_examples=10,
    )
    assert (single_class_model.weights, single_class_model.intercept) == (
        {},
        pytest.approx(np.log(10.5 / 0.5)),
    )


def test_held_out_predictions_match_labels(spark, large_dir):
    rows = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, large_dir))
    }
    assert all(
        row["held_out"] == by_hand.in_fold(doc_id, 0, 5) for doc_id, row in rows.items()
    )
    held_out = [
        label
        for label in read_table_rows(large_dir, "labels")
        if rows[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                rows[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        > 0.99
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flip):
        labels = [
            (doc_id, label ^ (flip and by_hand.in_fold(doc_id, 0, 5)))
            for doc_id, label in LABEL_ROWS
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("labelled"),
            documents=HIGH_QUALITY + LOW_QUALITY,
            labels=labels,
        )
        return sorted(collect_tuples(queries.quality_scores(spark, data_dir)))

    assert compute_scores(flip=True) == compute_scores(flip=False)
