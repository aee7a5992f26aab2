import random

import pytest

from pickwise.llm import queries, queries_sql
from pickwise.llm.passages import remove_repeated_passages
from tests.helpers import collect_tuples
from tests.llm import by_hand
from tests.llm.samples import EDGE_CASE_ROWS, make_df, generate_text, words


def reference_removals(rows, window):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in by_hand.ngrams(by_hand.split_on_whitespace(text), window):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        doc_words = by_hand.split_on_whitespace(text)
        ngrams = [] if doc_id is None else by_hand.ngrams(doc_words, window)
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        )
        yield doc_id, len(doc_words), len(removed_positions), by_hand.runs(
            removed_positions
        ), kept_text


def make_overlapping_text(seed):
    """Interleave filler with passages from a shared source; many overlap and some are just below the window size."""
    rng = random.Random(seed)
    source_words = words(900, 0)
    doc_words = []
    for passage_index in range(rng.randrange(4)):
        start = rng.randrange(800)
        doc_words += words(rng.randrange(3) * 20, 1000 * seed + passage_index + 1)
        doc_words += source_words[
            start : start + rng.choice([30, 49, 50, 51, 99, 100, 101, 170])
        ]
    return rng.choice([" ", "\n", " \t"]).join(doc_words)


@pytest.mark.parametrize("window", [50, 7, 1])
def test_removals_match_reference_on_edge_cases_and_overlapping_texts(spark, window):
    rows = EDGE_CASE_ROWS + [
        (100 + 37 * seed % 120, make_overlapping_text(seed)) for seed in range(120)
    ]
    cleaned_df = remove_repeated_passages(
        make_df(spark, rows), window, shard_bytes=80_000
    )
    by_hand.assert_same_records(
        collect_tuples(cleaned_df), reference_removals(rows, window)
    )


def test_keeps_frequent_passage_only_in_first_document(spark):
    rows = [(n, f"start{n} {generate_text(60, 1)} end{n}") for n in range(300)] + [
        (300, generate_text(60, 1).upper())
    ]
    kept_text_by_id = dict(
        collect_tuples(
            remove_repeated_passages(make_df(spark, rows)).select("doc_id", "kept_text")
        )
    )
    assert kept_text_by_id == {n: f"start{n} end{n}" for n in range(1, 300)} | dict(
        [rows[0], rows[-1]]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_repeated_passages(make_df(spark, []))) == []


def test_query_matches_sql(spark, tiny_dir):
    by_hand.assert_matches_sql(
        queries.passage_removals(spark, tiny_dir),
        queries_sql.PASSAGE_REMOVALS,
        tiny_dir,
    )
