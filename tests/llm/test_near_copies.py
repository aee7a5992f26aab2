import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from pickwise.llm import queries, queries_sql, verification
from pickwise.llm.arrays import mix64
from pickwise.llm.components import EDGE_SCHEMA, connected_components
from pickwise.llm.minhash import Similarity, band_hashes, signatures
from pickwise.llm.near_copies import (
    TensoredBanding,
    drop_near_duplicates,
    find_near_duplicates,
)
from pickwise.operators import joins
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import by_hand
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    generate_text,
    words,
)


def make_numbered_text(num_words):
    return " ".join(f"w{i}" for i in range(num_words))


# These texts have 100, 80, 64 and 51 four-word shingles. Only the 100/80 and 80/64 pairs meet the similarity threshold.
AT_THE_THRESHOLD = [
    (23, make_numbered_text(103)),
    (22, make_numbered_text(83)),
    (21, make_numbered_text(67)),
    (20, make_numbered_text(54)),
]
VARIANTS = [
    (1000 + seed, replace_random_words(generate_text(150, 1), 1 + seed % 7, seed))
    for seed in range(90)
]
BOILERPLATE = [
    (2000 + seed, f"{generate_text(100, 2)} {generate_text(4 + seed, 100 + seed)}")
    for seed in range(90)
]


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    """Disable automatic broadcast joins and salt join keys with 50 or more rows."""
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    monkeypatch.setattr(joins, "SALTS", 16)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_groups_match_reference_on_edge_cases_and_threshold_rows(spark):
    rows = EDGE_CASE_ROWS + AT_THE_THRESHOLD + VARIANTS + BOILERPLATE
    groups = collect_tuples(find_near_duplicates(make_df(spark, rows), Similarity(4)))
    assert_same_rows(
        groups, [(*row, row[0] == row[2]) for row in by_hand.groups(rows, 4)]
    )
    assert {row[0]: row[2] for row in groups if row[0] in range(20, 24)} == {
        20: 20,
        21: 21,
        22: 21,
        23: 21,
    }


@pytest.mark.parametrize("texts_per_block", [70, 12])
def test_splitting_cluster_into_blocks_preserves_connectivity(spark, texts_per_block):
    near_duplicates = [
        (doc_id + 500, f"{text} more")
        for doc_id, text in VARIANTS[5::7] + BOILERPLATE[60::3]
    ]
    rows = AT_THE_THRESHOLD + VARIANTS + BOILERPLATE + near_duplicates
    members_df = make_df(spark, rows).select(
        lit(0).cast("bigint").alias("cluster"), "doc_id", "text"
    )
    edges_df = verification.build_verified_links(
        members_df, Similarity(4), texts_per_block * 33_400
    )
    component_ids = by_hand.components(collect_tuples(edges_df))
    assert [component_ids.get(doc_id, doc_id) for doc_id, _ in rows] == [
        row[2] for row in by_hand.groups(rows, 4)
    ]


def test_skips_block_comparisons_for_close_variants_and_boilerplate(spark, monkeypatch):
    below_threshold = [
        (
            200 + seed,
            " ".join(generate_text(200, 1).split()[:170] + words(30, 200 + seed)),
        )
        for seed in range(60)
    ]
    rows = (
        [
            (seed, replace_random_words(generate_text(200, 1), 1, seed))
            for seed in range(150)
        ]
        + below_threshold
        + BOILERPLATE[40:]
    )
    members_df = make_df(spark, rows).select(
        lit(0).cast("bigint").alias("cluster"), "doc_id", "text"
    )
    original_compare = verification._compare_blocks
    compared_counts = []

    def count_and_compare(texts_df, similarity):
        compared_counts.append(texts_df.count())
        return original_compare(texts_df, similarity)

    monkeypatch.setattr(verification, "_compare_blocks", count_and_compare)
    edges = collect_tuples(
        verification.build_verified_links(members_df, Similarity(), 10 * 33_400)
    )
    assert by_hand.components(edges) == dict.fromkeys(
        range(150), 0
    ) and compared_counts == [0, 0]


def test_handles_skewed_duplicate_groups_without_broadcast(spark, everything_is_large):
    duplicates = [(5000 + i, generate_text(40, 5)) for i in range(300)]
    variants = [
        (seed, replace_random_words(generate_text(120, 1), 1 + seed % 3, seed))
        for seed in range(100, 400)
    ]
    rows = (
        duplicates + variants + [(None, "no id")] * 100 + AT_THE_THRESHOLD + BOILERPLATE
    )
    groups_df = find_near_duplicates(make_df(spark, rows), Similarity(4)).drop("kept")
    assert_same_rows(collect_tuples(groups_df), by_hand.groups(rows, 4))


def test_components_match_reference_when_edges_exceed_task_limit(
    spark, everything_is_large
):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 700)
    edges = [
        *pairwise(ids[:200]),
        *((ids[200], leaf) for leaf in ids[201:600]),
        *zip(ids[600:650], ids[650:]),
    ]
    components_df = connected_components(
        make_df(spark, [*edges, *edges[:9], (5, 5)], EDGE_SCHEMA), task_links=40
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        by_hand.components(edges).items()
    )


def test_tensored_banding_builds_one_key_per_band_pair(spark):
    banding = TensoredBanding.for_similarity(Similarity())
    (keys,) = (
        spark.range(1)
        .select(banding.table_keys(sequence(lit(1), lit(banding.bands))))
        .first()
    )
    assert (banding.bands * banding.rows, banding.tables, len(set(keys))) == (
        60,
        190,
        190,
    )


def test_false_negative_rate_matches_formula():
    banding = TensoredBanding(20)
    elements = mix64(np.arange(2000 * 100)).reshape(2000, 100)
    signature_pair = (
        signatures(subset.ravel(), 70 * np.arange(2001), 60)
        for subset in (elements[:, :70], elements[:, 30:])
    )
    matching_bands = np.equal(
        *(band_hashes(minhashes, banding.rows) for minhashes in signature_pair)
    ).sum(axis=0)
    assert (matching_bands < 2).mean() == pytest.approx(
        banding.miss_chance(0.4), abs=0.03
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [None, None, -(2**63), 1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13]
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "kept")),
        [(doc_id, "mine") for doc_id in expected],
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(find_near_duplicates(make_df(spark, []))) == []


def test_query_matches_sql(spark, small_dir):
    result_df = queries.near_copy_components(spark, small_dir)
    by_hand.assert_matches_sql(result_df, queries_sql.NEAR_COPY_COMPONENTS, small_dir)


def test_shuffle_size_scales_linearly_with_page_revisions(spark, monkeypatch):
    def generate_revisions(count):
        """Yield revisions that each change one word, except every 150th, which rewrites about a third of the page."""
        rng = random.Random(1)
        page = make_numbered_text(200).split()
        for revision in range(count):
            for position in (
                range(60) if revision % 150 == 149 else [rng.randrange(200)]
            ):
                page[position] = f"r{revision}x{position}"
            yield revision, " ".join(page)

    original_compare = verification._compare_blocks
    shuffled_counts = []

    def count_and_compare(texts_df, similarity):
        shuffled_counts.append(
            texts_df.agg(F.sum(col("rest_blocks") + col("core_blocks"))).first()[0] or 0
        )
        return original_compare(texts_df, similarity)

    monkeypatch.setattr(verification, "_compare_blocks", count_and_compare)
    for count in (2400, 600):
        members_df = make_df(spark, generate_revisions(count)).select(
            lit(0).cast("bigint").alias("cluster"), "doc_id", "text"
        )
        edges_df = verification.build_verified_links(
            members_df, Similarity(), 32 * 34_000
        )
    large_shuffle_size = sum(shuffled_counts[:2])
    small_shuffle_size = sum(shuffled_counts[2:])
    assert (
        large_shuffle_size < 5 * small_shuffle_size and large_shuffle_size < 15 * 2400
    )
    component_ids = by_hand.components(collect_tuples(edges_df))
    expected = by_hand.groups(list(generate_revisions(600)), 5)
    assert [component_ids.get(doc_id, doc_id) for doc_id, _, _ in expected] == [
        row[2] for row in expected
    ]
    assert len(set(component_ids.values())) == 4
