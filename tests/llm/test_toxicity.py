"""Tests for the toxicity classifier, using made-up insults."""

import re
from collections import Counter

import numpy as np
import pytest

from pickwise.llm import queries
from pickwise.llm.positive_unlabelled import (
    SparseExamples,
    minimise_risk,
    non_negative_risk,
)
from pickwise.llm.tables import read_table, training_labels
from pickwise.llm.toxicity import estimate_class_prior, fit_toxicity, with_toxicity
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_df, generate_text

IDS_SCHEMA = "doc_id bigint"
INSULTS = ["snorgle", "blorft", "Grumbix"]
NON_TOXIC = [(1000 + i, generate_text(60, i)) for i in range(240)]
TOXIC = [
    (2000 + i, f"{generate_text(60, 500 + i)} {INSULTS[i % 3]}!") for i in range(60)
]


def reference_term_weights(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    stems = [
        word[:size] + b"-" for word in words for size in (5, 7) if len(word) > size
    ]
    return {
        term: min(100 * count / (len(words) + 50), 1)
        for term, count in Counter(words + stems).items()
    }


def reference_scores(rows, positives, prior, passes):
    """Fit on a dense matrix of unhashed terms and return the selected term count and each row's score."""
    text_counts = Counter(text for _, text in rows)
    term_weights = {text: reference_term_weights(text) for text in text_counts}
    toxic = [text for _, text in positives]
    terms = [
        term
        for term, n in Counter(
            term for text in set(toxic) for term in term_weights[text]
        ).items()
        if n > 1
    ]

    def vectorize(texts):
        return np.array(
            [[term_weights[text].get(term, 0) for term in terms] for text in texts]
        )

    toxic_fraction = (
        prior
        * len(rows)
        * np.mean([1 / text_counts[text] for text in toxic])
        / len(text_counts)
    )
    observed = vectorize(set(toxic)).sum(0)
    expected = vectorize(text_counts).mean(0) * len(set(toxic))
    llr = (observed * np.log(observed / expected) - observed + expected) * (
        observed > expected * max(1, 0.5 / toxic_fraction)
    )
    uncovered = 1 - np.minimum(vectorize(toxic) @ (llr >= 3.5), 1)
    is_selected = (llr >= 3.5) | (llr >= 1.5) & (uncovered @ vectorize(toxic) >= 1)
    positive_features = vectorize(toxic)[:, is_selected]
    design_matrix = np.column_stack(
        [vectorize(text for _, text in rows)[:, is_selected], np.ones(len(rows))]
    )

    def predict_proba(parameters):
        return 1 / (1 + np.exp(-design_matrix @ parameters))

    def unlabelled_loss(parameters):
        scores = predict_proba(parameters)
        return np.append(scores * (1 - scores) @ design_matrix, scores.sum()) / len(
            rows
        )

    examples = SparseExamples(
        len(toxic),
        *np.nonzero(positive_features),
        positive_features[positive_features > 0],
    )
    return (
        is_selected.sum(),
        predict_proba(
            minimise_risk(examples, unlabelled_loss, is_selected.sum(), prior, passes)
        ).tolist(),
    )


def test_term_count_and_scores_match_dense_reference(spark):
    rows = (
        NON_TOXIC
        + TOXIC
        + EDGE_CASE_ROWS
        + [(5000 + i, TOXIC[i % 2][1]) for i in range(10)]
    )
    docs, positives = make_df(spark, rows), TOXIC[:27]
    model = fit_toxicity(docs, make_df(spark, positives), prior=0.23, passes=6)
    n_terms, scores = reference_scores(rows, positives, prior=0.23, passes=6)
    assert len(model.terms) == n_terms >= len(INSULTS)
    expected = [(doc_id, score) for (doc_id, _), score in zip(rows, scores)]
    assert_same_rows(
        collect_tuples(with_toxicity(docs, model).select("doc_id", "toxicity")),
        expected,
        tolerance=1e-6,
    )


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    examples = SparseExamples(
        6, rng.integers(0, 6, 20), rng.integers(0, 4, 20), rng.random(20)
    )
    parameters = rng.normal(size=5)
    *gradient, loss = examples.loss_as_negatives(parameters)
    numerical_gradient = [
        (examples.loss_as_negatives(parameters + 1e-7 * step)[-1] - loss) / 1e-7
        for step in np.eye(5)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_negative_risk_estimate_is_clipped_and_its_gradient_reversed():
    positive = np.array([0.1, 0.9])
    risk, direction = non_negative_risk(positive, np.array([0.3, 0.5]), prior=0.2)
    assert (risk, *direction) == pytest.approx((0.2 * 0.1 + 0.5 - 0.18, 0.3 - 2 * 0.02))
    risk, direction = non_negative_risk(positive, np.array([0.3, 0.1]), prior=0.2)
    assert (risk, *direction) == pytest.approx((0.2 * 0.1, 0.02 - 0.3))


def test_detects_unlabelled_toxic_documents_among_edge_case_rows(spark):
    docs = make_df(spark, NON_TOXIC + TOXIC + EDGE_CASE_ROWS)
    positives = make_df(
        spark,
        [(doc_id,) for doc_id, _ in TOXIC[:27] + TOXIC[:3]] + [(None,), (999,)],
        IDS_SCHEMA,
    )
    scored = with_toxicity(
        docs, fit_toxicity(docs, positives, prior=0.21, passes=10), "features"
    )
    scores = dict(collect_tuples(scored.select("doc_id", "features")))
    assert scored.columns == docs.columns and scored.count() == docs.count()
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        doc_id for doc_id, _ in TOXIC
    }
    assert scores[1] == scores[2] == min(scores.values()) > 0


@pytest.mark.parametrize("is_toxic", [True, False])
def test_heavily_duplicated_text_does_not_suppress_toxic_terms(spark, is_toxic):
    duplicates = [
        (5000 + i, (TOXIC if is_toxic else NON_TOXIC)[0][1]) for i in range(150)
    ]
    docs = make_df(spark, NON_TOXIC + TOXIC + duplicates)
    toxic = TOXIC + duplicates * is_toxic
    positives = make_df(
        spark,
        [(doc_id,) for doc_id, _ in TOXIC[:27] + duplicates[:68] * is_toxic],
        IDS_SCHEMA,
    )
    model = fit_toxicity(
        docs, positives, prior=1.05 * len(toxic) / docs.count(), passes=10
    )
    flagged = with_toxicity(docs, model).where("toxicity >= 0.5")
    assert set(collect_tuples(flagged.select("doc_id", "text"))) == set(toxic)


def test_ignores_rare_words_in_long_positive_documents(spark):
    long_toxic = [
        (3000 + i, f"{generate_text(5000, i)} quillwort {'snorgle ' * 80}")
        for i in range(6)
    ]
    positives = make_df(
        spark, [(doc_id,) for doc_id, _ in TOXIC[:27] + long_toxic], IDS_SCHEMA
    )
    model = fit_toxicity(
        make_df(spark, NON_TOXIC + TOXIC + long_toxic), positives, prior=0.23, passes=6
    )
    scored = with_toxicity(
        make_df(spark, [(1, ""), (2, "quillwort"), (3, "snorgle")]), model
    )
    scores = dict(collect_tuples(scored.select("text", "toxicity")))
    assert scores[""] == scores["quillwort"] < 0.5 < scores["snorgle"]


def test_scores_default_to_prior_without_positive_examples(spark):
    model = fit_toxicity(make_df(spark, []), make_df(spark, [], IDS_SCHEMA), prior=0.1)
    assert collect_tuples(
        with_toxicity(make_df(spark, [(1, "any")]), model).select("toxicity")
    ) == [(pytest.approx(0.1),)]
    assert collect_tuples(with_toxicity(make_df(spark, []), model)) == []


def test_learns_no_terms_from_positives_without_words(spark):
    model = fit_toxicity(
        make_df(spark, EDGE_CASE_ROWS[:6]),
        make_df(spark, [(1,), (2,)], IDS_SCHEMA),
        prior=0.1,
        passes=2,
    )
    assert len(model.terms) == 0


def test_prior_ignores_null_labels_and_is_strictly_between_zero_and_one(spark):
    def prior(*labels):
        return estimate_class_prior(
            make_df(spark, [(label,) for label in labels], "label int"), margin=1
        )

    assert prior(*[1] * 100, *[0] * 300, None) == pytest.approx(0.25, abs=0.002)
    assert 0 < prior() < 0.5 < prior(1, 1) < 1


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, large_dir):
    rows = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity_scores(spark, large_dir))
    }
    held_out = [
        label
        for label in read_table_rows(large_dir, "labels")
        if rows[label["doc_id"]]["held_out"]
    ]
    non_toxic, toxic = (
        [rows[row["doc_id"]]["predicted"] for row in held_out if row["toxic"] == target]
        for target in (0, 1)
    )
    assert np.mean(non_toxic) < 0.005 and np.mean(toxic) > 0.9


def test_generalizes_to_unseen_documents_from_few_positives(
    spark, small_dir, large_dir
):
    docs = read_table(spark, small_dir, "documents")
    labels = training_labels(spark, small_dir, "toxic")
    model = fit_toxicity(docs, labels.where("label = 1"), estimate_class_prior(labels))
    unseen = read_table(spark, large_dir, "documents").join(docs, "text", "left_anti")
    scored = with_toxicity(
        unseen.join(read_table(spark, large_dir, "labels"), "doc_id"), model
    )
    flag_rates = dict(
        collect_tuples(
            scored.selectExpr("toxic", "int(toxicity >= 0.5) AS flag")
            .groupBy("toxic")
            .avg("flag")
        )
    )
    assert flag_rates[0] < 0.01 and flag_rates[1] > 0.75


def test_selects_all_ten_thousand_toxic_terms_from_large_candidate_set(spark):
    def make_filler(index):
        return " ".join(
            np.base_repr(36**3 + 12 * index + offset, 36) for offset in range(12)
        )

    toxic = [
        (i, f"{make_filler(i // 2)} z{np.base_repr(36**3 + i // 2, 36)}")
        for i in range(20_000)
    ]
    toxic = [(doc_id, text + "!" * (doc_id % 2)) for doc_id, text in toxic]
    non_toxic = [
        (20_000 + i, make_filler(i // 10) + "." * (i % 10)) for i in range(100_000)
    ]
    docs = make_df(spark, toxic + non_toxic)
    model = fit_toxicity(docs, docs.where("doc_id < 20000"), prior=0.17, passes=6)
    assert len(model.terms) == 10_000
    flagged = with_toxicity(docs, model).where("toxicity >= 0.5")
    assert collect_tuples(flagged.selectExpr("count(*)", "max(doc_id)")) == [
        (20_000, 19_999)
    ]
