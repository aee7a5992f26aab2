"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pickwise.llm import personal_data, queries
from pickwise.llm.personal_data import (
    BASE_KINDS,
    redact_personal_data,
    with_personal_data,
)
from tests.helpers import assert_same_rows, read_table_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_ROWS, make_df, generate_text, write_tables

CARD = "4111 1111 1111 1111"
EDGE_CASE_TEXTS = [
    "😀é Ann.Lee+x@mail.example.org., b@c@d.e@f.g @h.i j@k l@.m n@o..p q@r.s_t@u.v",
    f"1.2.3.4.5.6.7.8 256.1.1.1.1 1.2.3 v10.0.0.0255x {'0' * 5000}7.1.1.1 {'9' * 5000}.1.1.1 ١.٢.٣.٤",
    f"{CARD}, {CARD} 7, 4111-1111-1111-1112, 4111  1111 1111 1111, {'0' * 13}, {'0' * 14}, {'0' * 19}, {'0' * 20}",
    "+1 (555) 010-0199. +123456789 +1234567890123456 ++49 30 1234567 - +0000000000000000@x.y +1.2.3.4567890",
    f"{generate_text(100_000, 1)} last@example.org",
]
FRAGMENTS = [
    *"@@@...  --++()_%aZé:",
    "0",
    "00000",
    "1",
    "25",
    "256",
    "18",
    "1.2.",
    "a.b",
    CARD,
    "+1 555 0100",
    "tel",
]
EXTENDED_PII_CASES = {
    "write to {}.": [
        ("mailbox", "josé@coruña.example"),
        ("mailbox", "ann [at] example [DOT] org"),
    ],
    "'{}'": [("mailbox", "d'andré@example.org")],
    "ftp://{}@localhost/x": [("login", "ann:open-sesame")],
    "from {}.": [("ipv6", "2001:db8::8a2e:370:7334"), ("mac", "00:1B:44:11:3A:B7")],
    "mac:{}": [("mac", "00:1b:44:11:3a:b7")],
    "pay {} NOW": [
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432"),
    ],
    "Account no.: {}, thanks": [("account", "12-345678")],
    "call me at {}.": [("dial", "(555) 010-0199")],
    '<a href="tel:{}">': [("dial", "5550100")],
    "SSN {}": [("ssn", "123-45-6789")],
    "passport number is {};": [("passport", "C01X00T47")],
    "lives at {}, near me": [
        ("street", "221B North Baker Street"),
        ("street", "12 5th Ave"),
        ("street", "Lindenstraße 12a"),
        ("street", "8, rue de la Paix"),
        ("street", "Calle Mayor, 5"),
    ],
}
NON_PII_TEXTS = [
    "meet @ noon, or ask @support; (at) times; https://example.org/a@b",
    "std::vector, dead::beef, at 12:30:45, a ratio of 3:2",
    "DE89 3704 0044 0532 0130 01 and CODE89370400440532013000",
    "the hotel 5550100, tell 5550100, take into account 12 cases, call on 2023-01-15",
    "SSN 000-12-3456, passport CONTROL",
    "a street, 12 miles down the road, Wall Street, unterwegs 12, der Weg 3, la rue est longue, calle 7",
]


def passes_luhn(number):
    weighted_digits = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def reference_base_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda value: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda value: max(
            map(float, value.split("."))
        )
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda value: 10
        <= len(extract_digits(value))
        <= 15,
    }
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(
            pattern, text if re.search("[@0-9]", text or "") else ""
        )
        if is_valid(match[0])
    ]
    return [
        f"{BASE_KINDS[kind_index]}:{start}:{end}"
        for start, kind_index, end in sorted(spans)
    ]


def assert_base_spans(result_df, rows):
    def build_expected_row(doc_id, text):
        spans = reference_base_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in BASE_KINDS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            spans,
        )

    actual = [
        (*row, re.findall(r"\b(?:email|ip|card|phone):\d+:\d+", spans))
        for *row, spans in collect_tuples(result_df)
    ]
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])
    assert all(any(row[column_index] for row in actual) for column_index in range(1, 5))


def detect_pii(spark, texts):
    rows = collect_tuples(
        with_personal_data(make_df(spark, list(enumerate(texts)))).select(
            "text", "personal_data"
        )
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in rows
    ]


def test_base_spans_match_reference_on_edge_cases_and_fuzzed_texts(spark, tmp_path):
    fuzz_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40))
        for seed in range(6000)
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS + fuzz_texts, 100))
    assert_base_spans(
        queries.personal_data_spans(spark, write_tables(tmp_path, documents=rows)), rows
    )


def test_sample_spans_match_reference_and_clean_documents_have_no_spans(
    spark, small_dir
):
    result_df = queries.personal_data_spans(spark, small_dir)
    assert_base_spans(
        result_df,
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_dir, "documents")
        ],
    )
    assert result_df.where(
        "n_email + n_ip + n_card + n_phone = 0 AND spans != ''"
    ).isEmpty()


def test_detects_extended_pii_with_exact_offsets(spark):
    cases = [
        (template.format(value), [(kind, value)])
        for template, spans in EXTENDED_PII_CASES.items()
        for kind, value in spans
    ]
    assert detect_pii(spark, [text for text, _ in cases]) == [
        spans for _, spans in cases
    ]


def test_does_not_flag_anchors_without_pii(spark):
    assert detect_pii(spark, NON_PII_TEXTS) == [[]] * len(NON_PII_TEXTS)


def test_sorts_same_start_spans_by_kind_and_drops_redundant_extended_spans(spark):
    assert detect_pii(
        spark, ["núñez@example.org", "1.2.3.4@example.org", "tel:+1 555 010 0199"]
    ) == [
        [("mailbox", "núñez@example.org"), ("email", "ez@example.org")],
        [("email", "1.2.3.4@example.org"), ("ip", "1.2.3.4")],
        [("phone", "+1 555 010 0199")],
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a@",
        "@a.",
        "1",
        "1.",
        "1 ",
        "+1",
        ":a",
        "://a",
        "DE1",
        "tel ",
        " A St",
        "rue A ",
    ],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    list(personal_data._scan(pa.array([unit * 30_000])))
    assert time.process_time() - start_time < 5


def test_redacts_only_selected_kinds_and_preserves_other_text(spark):
    docs_df = make_df(
        spark,
        [(0, f"é josé@example.org paid with {CARD} from 10.0.0.1"), *EDGE_CASE_ROWS],
    )
    redacted_df = docs_df.withColumn(
        "text", redact_personal_data(col("text"), ["mailbox", "email", "card"])
    )
    assert collect_tuples(redacted_df.select("doc_id", "text")) == [
        (0, "é [MAILBOX] paid with [CARD] from 10.0.0.1"),
        *EDGE_CASE_ROWS,
    ]
    assert with_personal_data(docs_df, column="key").columns == docs_df.columns


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(with_personal_data(make_df(spark, []))) == []
