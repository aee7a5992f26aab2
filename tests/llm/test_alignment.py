import hashlib
import json
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pickwise.llm import alignment, queries
from pickwise.llm.alignment import align_tokens, count_links, with_link_support
from pickwise.llm.token_spans import TokenizerPair
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_df, read_tokenizer_json, write_tables

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

FRAGMENTS = [
    *"    \n\n\r\t\x00\x1c\x85\xa0 　.,;'9é語鬱😀𒀀�",
    "'s",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
LOSSY_ROUND_TRIP_ROWS = [
    (20, "a▁b"),
    (21, "fine ▁ and then"),
    (22, "▁"),
    (23, "ends with▁"),
    (24, "fine and then"),
]
FUZZ_ROWS = [
    (100 + seed, "".join(random.Random(seed).choices(FRAGMENTS, k=1 + seed % 24)))
    for seed in range(1500)
]


class ReferenceAligner:
    """Reference implementation that encodes full texts and derives token end offsets from cumulative byte lengths."""

    def __init__(self):
        self.a = Tokenizer.from_str(read_tokenizer_json())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        )

    def piece_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokens(self, text):
        """Return the token IDs and end offsets for both tokenizers as (a_ids, b_ids, a_ends, b_ends)."""
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = self.b.encode(text or "")
        a_bytes = [
            bytes(map(CHAR_TO_BYTE.get, self.a.id_to_token(token_id)))
            for token_id in a_ids
        ]
        b_bytes = list(map(self.piece_bytes, b_ids))
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        ):
            return [], [], [], []
        return (
            a_ids,
            b_ids,
            list(accumulate(map(len, a_bytes))),
            list(accumulate(map(len, b_bytes))),
        )

    def groups(self, text):
        a_ids, b_ids, a_ends, b_ends = self.tokens(text)
        b_boundaries = {end: index for index, end in enumerate(b_ends, 1)}
        boundaries = [
            (0, 0),
            *(
                (index, b_boundaries[end])
                for index, end in enumerate(a_ends, 1)
                if end in b_boundaries
            ),
        ]
        return [
            (a_ids[a_from:a_to], b_ids[b_from:b_to])
            for (a_from, b_from), (a_to, b_to) in pairwise(boundaries)
        ]

    def report(self, rows):
        doc_groups = [(doc_id, self.groups(text)) for doc_id, text in rows]
        counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
        max_counts = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        for doc_id, groups in doc_groups:
            serialized = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            )
            yield (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(groups),
                sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
                sum(counts[a[-1], b[-1]] for a, b in groups),
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )


@pytest.fixture(scope="module")
def slow():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_ids_and_offsets_match_full_text_encoding(
    spark, slow, pair, monkeypatch, by_word
):
    assert pair.by_word
    monkeypatch.setattr(alignment, "_WORDS_AT_ONCE", 700)
    rows = (
        LOSSY_ROUND_TRIP_ROWS
        + FUZZ_ROWS
        + [row for row in EDGE_CASE_ROWS if by_word or row[0] != 8]
    )
    aligned_df = align_tokens(
        make_df(spark, rows),
        pair._replace(by_word=by_word),
        ["a_ids", "b_ids", "a_ends", "b_ends"],
    )
    assert collect_tuples(aligned_df.drop("n_a", "n_b", "n_groups")) == [
        (doc_id, *slow.tokens(text)) for doc_id, text in rows
    ]


def test_links_byte_tokens_within_multibyte_character(spark, pair):
    (row,) = collect_dicts(align_tokens(make_df(spark, [(1, "a𒀀")]), pair))
    assert row["a_ends"] == row["b_ends"] == [2, 3, 4, 5, 6]
    assert row["groups"] == ";".join(
        f"{a_id}|{b_id}" for a_id, b_id in zip(row["a_ids"], row["b_ids"])
    )
    assert sorted(row["links"]["counts"]) == [1, 1, 1, 2]


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_ROWS + LOSSY_ROUND_TRIP_ROWS + FUZZ_ROWS,
        [(1, None), (2, ""), (3, "▁")],
        [],
    ],
)
def test_report_matches_reference_on_edge_cases(spark, slow, tmp_path, rows):
    assert_same_rows(
        collect_tuples(
            queries.token_alignments(spark, write_tables(tmp_path, documents=rows))
        ),
        slow.report(rows),
    )


def test_report_matches_reference_on_sample_documents(spark, slow, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    assert_same_rows(
        collect_tuples(queries.token_alignments(spark, tiny_dir)), slow.report(rows)
    )


def test_tied_links_all_rank_best_and_unseen_links_have_zero_support(spark):
    def make_links_df(*rows):
        links = [
            ({"pairs": [a * 2**32 + b for a, b in row], "counts": list(row.values())},)
            for row in rows
        ]
        return spark.createDataFrame(links, f"links {alignment.FIELDS['links']}")

    counts_df = count_links(
        make_links_df({(0, 0): 1, (1, 7): 2, (2, 7): 3}, {(1, 7): 1, (3, 7): 2})
    )
    assert sorted(collect_tuples(counts_df)) == [
        (0, 0, 1, True),
        (1, 7, 3, True),
        (2, 7, 3, True),
        (3, 7, 2, False),
    ]
    support_df = with_link_support(
        make_links_df({(0, 0): 1, (2, 7): 2, (2, 8): 5, (3, 7): 1}, {}), counts_df
    )
    assert collect_tuples(support_df.select("support.*")) == [(9, 3, 9), (0, 0, 0)]


def test_lossy_normalization_or_invalid_utf8_yields_no_tokens(spark, tmp_path):
    lowercase_tokenizer_path = tmp_path / "folding.json"
    lowercase_tokenizer_path.write_text(
        json.dumps(
            json.loads(read_tokenizer_json()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    invalid_utf8_df = spark.range(4, 5).select("id", lit(b"caf\xe9").cast("string"))
    docs_df = (
        make_df(spark, [(1, "plain words"), (2, "Plain words"), (3, "more")])
        .select("doc_id", "text")
        .union(invalid_utf8_df)
    )
    aligned_df = align_tokens(
        docs_df.coalesce(1),
        TokenizerPair.load(a_file=lowercase_tokenizer_path),
        fields=[],
    )
    assert collect_tuples(aligned_df) == [
        (1, 2, 2, 2),
        (2, 0, 0, 0),
        (3, 1, 1, 1),
        (4, 0, 0, 0),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(
            a_file=os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
