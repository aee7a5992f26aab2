"""Brute-force Python reference implementations of the text operators."""

import re
import zlib
from itertools import combinations

import duckdb

from pickwise.llm.tables import TABLE_SCHEMAS
from tests.helpers import assert_same_rows, collect_tuples


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def in_fold(doc_id, fold, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingle_set(text, size):
    words = split_on_whitespace(ascii_lower(text))
    return set(ngrams(words, min(size, len(words)))) if words else set()


def components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def groups(rows, shingle_size, threshold_percent=80):
    """Cluster rows by Jaccard similarity and return (doc_id, shingle count, minimum id in its component) for each."""
    shingle_sets = [(doc_id, shingle_set(text, shingle_size)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id) and (overlap := len(left_set & right_set))
        if 100 * overlap
        >= threshold_percent * (len(left_set) + len(right_set) - overlap)
    ]
    component_ids = components(edges)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]


def runs(positions):
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def assert_same_records(actual, expected):
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def assert_matches_sql(df, sql, folder):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(collect_tuples(df), expected.fetchall())
