"""The secret token in these documents is synthetic test data."""

import numpy as np
import pytest

import corpus_pipeline
from pickwise.llm.quality import fit_quality_rules, with_quality
from pickwise.llm.tables import TABLE_SCHEMAS, read_table, training_labels
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.llm import by_hand
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    generate_text,
    write_tables,
)
from tests.llm.test_packing import validate_sequences, reference_pieces

BENCHMARK_ITEM = " ".join(f"q{i}" for i in range(20))
CLEAN = [(100 + i, generate_text(150 + i, 100 + i)) for i in range(30)]
LOW_QUALITY = [
    (200 + i, generate_text(150 + i, 200 + i).replace(" ", "### ")) for i in range(15)
]
DUPLICATES = [(300, CLEAN[0][1]), (301, replace_random_words(CLEAN[1][1], 1, 1))]
CONTAMINATED = [(400, f"{generate_text(150, 400)} {BENCHMARK_ITEM}")]
WITH_SECRETS = [(500, f"{generate_text(150, 500)} token=abcdefgh12345678")]


def documents(rows):
    return [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(
            CLEAN + LOW_QUALITY + DUPLICATES + CONTAMINATED + WITH_SECRETS
        ),
        labels=[(doc_id, int(doc_id < 200), 0) for doc_id, _ in CLEAN + LOW_QUALITY],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_pipeline_applies_all_stages_end_to_end(spark, folder, tokenizer):
    pieces = collect_dicts(corpus_pipeline.run(spark, folder))
    expected = reference_pieces(
        tokenizer, [*CLEAN, (500, f"{generate_text(150, 500)} token=[REDACTED]")]
    )
    assert_same_rows(
        [
            tuple(map(row.get, ("doc_id", "piece", "start", "length", "ids")))
            for row in pieces
        ],
        expected,
    )
    assert len(validate_sequences(pieces)) < len(pieces)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_filters_edge_case_rows_without_modifying_them(spark, folder, stage):
    rows = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    docs_df = make_df(spark, rows, TABLE_SCHEMAS["documents"])
    result_df = stage(spark, docs_df, folder)
    output_rows = collect_tuples(result_df)
    assert result_df.dtypes == docs_df.dtypes and set(output_rows) <= set(
        collect_tuples(docs_df)
    )
    assert np.isin([8, 10, 12], [row[0] for row in output_rows]).all()


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert collect_tuples(corpus_pipeline.run(spark, write_tables(tmp_path))) == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_output_matches_expected_rows(spark, folder, tokenizer, name):
    rows = (
        EDGE_CASE_ROWS
        + LOW_QUALITY[:2] * 2
        + DUPLICATES
        + CLEAN[:2]
        + CONTAMINATED * 2
        + WITH_SECRETS * 2
    )
    docs_df = make_df(spark, documents(rows), TABLE_SCHEMAS["documents"])
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        pieces = collect_tuples(
            result_df.select("doc_id", "piece", "start", "length", "ids")
        )
        return assert_same_rows(pieces, reference_pieces(tokenizer, rows))

    canonical_ids = {
        doc_id
        for doc_id, _, component_id in by_hand.groups(rows, 5)
        if doc_id == component_id
    } - {None}
    canonical_rows = [
        max((row for row in rows if row[0] == doc_id), key=lambda row: row[1] or "")
        for doc_id in canonical_ids
    ]
    expected = {
        "quality": [row for row in rows if row not in LOW_QUALITY],
        "near_duplicates": canonical_rows + [row for row in rows if row[0] is None],
        "decontamination": [row for row in rows if row not in CONTAMINATED],
        "secrets": [
            (doc_id, text and text.replace("abcdefgh12345678", "[REDACTED]"))
            for doc_id, text in rows
        ],
    }[name]
    if name == "quality":
        # The rules are fitted only on clean and low-quality text, so score the edge cases to see which are rejected.
        rules = fit_quality_rules(
            read_table(spark, folder, "documents"),
            training_labels(spark, folder, "quality"),
        )
        rejected_rows = collect_tuples(
            with_quality(make_df(spark, EDGE_CASE_ROWS), rules)
            .where("quality < 0.3")
            .select("doc_id", "text")
        )
        expected = [row for row in expected if row not in rejected_rows]
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(make_df(spark, documents(expected), TABLE_SCHEMAS["documents"])),
    )
