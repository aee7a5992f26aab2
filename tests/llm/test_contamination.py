import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pickwise.llm import contamination, queries, queries_sql
from pickwise.llm.contamination import with_contamination
from pickwise.llm.words import TokenizedTexts
from pickwise.llm.wu_manber import WuManber
from tests.helpers import collect_tuples
from tests.llm import by_hand
from tests.llm.samples import EDGE_CASE_ROWS, make_df, generate_text, words

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = [f"q{i}" for i in range(30)]
BENCHMARK = [
    (9, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[10:]).upper()),
    (10, "two three"),
    (11, "one"),
    (11, "one"),
    (12, "la " * 20),
    (13, None),
    (14, "?!"),
    (None, " ".join(words(120_000, 8)[-13:])),
    (15, "ärger İ"),
]
DOCS = EDGE_CASE_ROWS + [
    (20, "-".join(QUESTION[:13])),
    (21, " ".join(QUESTION[:12])),
    (22, " ".join(QUESTION[12:20])),
    (23, f"{generate_text(247, 23)} {' '.join(QUESTION[17:])}"),
    (24, f"{generate_text(248, 24)} {' '.join(QUESTION[17:])}"),
    (25, " ".join([*QUESTION[:14], "gap", *QUESTION[14:]])),
]


def reference_findings(text, benchmark):
    def tokenize(raw_text):
        return re.findall(
            r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", by_hand.ascii_lower(raw_text)
        )

    doc_words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        if size := min(13, len(tokenize(item_text))):
            item_ngrams = set(by_hand.ngrams(tokenize(item_text), size))
            starts = [
                start
                for start, ngram in enumerate(by_hand.ngrams(doc_words, size))
                if ngram in item_ngrams
            ]
            hit_positions.update(
                start + offset for start in starts for offset in range(size)
            )
            item_ids.update([str(item_id)] if starts and item_id is not None else [])
    return (
        len(doc_words),
        len(hit_positions),
        by_hand.runs(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("length", [1, 2, 4, 5, 9, 13])
def test_wu_manber_finds_all_matches_over_small_alphabet(length):
    rng = random.Random(length)
    patterns = [rng.choices("ab", k=length) for _ in range(6)]
    texts = [
        rng.choices("ab", k=size) for size in (0, 3, 127, 128, 129, 20_000, length)
    ]
    pattern_tokens, text_tokens = (
        TokenizedTexts.of(pa.array(list(map(" ".join, word_lists))))
        for word_lists in (patterns, texts)
    )
    expected = [
        (int(text_offset) + start, pattern_index)
        for text_offset, text in zip(text_tokens.bounds, texts)
        for start, ngram in enumerate(by_hand.ngrams(text, length))
        for pattern_index, pattern in enumerate(patterns)
        if list(ngram) == pattern
    ]
    assert (
        expected
        and sorted(
            zip(
                *WuManber(pattern_tokens, pattern_tokens.bounds[:-1], length).search(
                    text_tokens
                )
            )
        )
        == expected
    )


def test_wu_manber_skips_most_words(monkeypatch):
    pattern_tokens = TokenizedTexts.of(pa.array([generate_text(500, 1)]))
    text_tokens = TokenizedTexts.of(pa.array([generate_text(50_000, 2)]))
    matcher = WuManber(pattern_tokens, np.arange(488), 13)
    original_hashes_at = TokenizedTexts.hashes_at
    probed_positions = []
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes_at",
        lambda self, positions: probed_positions.extend(positions)
        or original_hashes_at(self, positions),
    )
    assert len(matcher.stops(text_tokens)) < 100 and len(probed_positions) < 50_000 / 3


@pytest.mark.parametrize("block_bytes", [2**20, 300])
@pytest.mark.parametrize("searched_bytes", [2**22, 50])
def test_findings_match_reference_on_edge_cases(
    spark, monkeypatch, block_bytes, searched_bytes
):
    monkeypatch.setattr(contamination, "_SEARCHED_BYTES", searched_bytes)
    monkeypatch.setattr(contamination, "_PORTIONS_PER_LOAD", 3)
    docs_df = make_df(spark, DOCS)
    result_df = with_contamination(
        docs_df,
        make_df(spark, BENCHMARK, ITEMS_SCHEMA),
        block_bytes=block_bytes,
        column="block",
    )
    findings = collect_tuples(result_df.select("doc_id", "block.*"))
    assert result_df.columns == docs_df.columns
    by_hand.assert_same_records(
        findings,
        [(doc_id, *reference_findings(text, BENCHMARK)) for doc_id, text in DOCS],
    )
    assert [row[-1] for row in findings if row[0] in range(20, 26)] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_tuples(
            with_contamination(
                make_df(spark, []), make_df(spark, BENCHMARK, ITEMS_SCHEMA)
            )
        )
        == []
    )
    result_df = with_contamination(
        make_df(spark, [(1, "one two")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_tuples(result_df.select("contamination.*")) == [
        (2, 0, [], [], False)
    ]


def test_query_matches_sql(spark, small_dir):
    by_hand.assert_matches_sql(
        queries.benchmark_overlap(spark, small_dir),
        queries_sql.BENCHMARK_OVERLAP,
        small_dir,
    )
