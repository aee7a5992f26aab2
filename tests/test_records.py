"""Tests for JSON parsing edge cases that a lenient parser would mishandle. The malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pickwise.operators import documents, records
from pickwise.operators.exact_json import members
from pickwise.schemas import CORE_FIELDS
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_df,
    stop,
    stored_file,
    collect_tuples,
)

FIELDS = ("match_id", *CORE_FIELDS)

TEXTS = [
    '{"match_id": 1, "match_id": 2}',
    '{"match_id": 1, "match_id": "2"}',
    '{"match_id": 1, "avg_rank_tier": 70, "avg_rank_tier": null}',
    '{"match_id": 1, "nested": {"a": 1, "a": 2}, "radiant_team": "1"}',
    '{"match_id": 1.0}',
    '{"match_id": 1e2}',
    '{"match_id": -0}',
    '{"match_id": 01}',
    '{"match_id": true}',
    '{"match_id": 9223372036854775807, "start_time": 9223372036854775808, "avg_rank_tier": 2147483648}',
    '{"match_id": 1, "radiant_win": 1.0, "start_time": 5.0, "radiant_team": 5}',
    '{"match_id": 1, "radiant_win": "true", "avg_rank_tier": "70", "dire_team": ["1"]}',
    '{"match_id": 1, "radiant_win": 0}',
    '{"match_id": 1, "radiant_win": 2}',
    '{"m\\u0061tch_id": 1, "radiant_team": "\\u0031"}',
    '{"MATCH_ID": 1}',
    '{"match_id": 1, "score": NaN}',
    '{"match_id": 1,}',
    "{'match_id': 1}",
    '{"match_id": 1} // note',
    '{"match_id": 1}}',
    '{"match_id": 1}]',
    '{"match_id": 1}, 5',
    '{"match_id": 1}{"match_id": 2}',
    ' \t{"match_id": 1} ',
    '"{\\"match_id\\": 1}"',
    '[{"match_id": 1}]',
    '{"match_id": 1, "remark": "' + "x" * 300_000 + '"}',
]

# Valid JSON members that exceed a JVM parser limit, plus one that is only too deeply nested to split in the JVM.
EXTREMES = {
    "long key": '"' + "k" * 60_000 + '": 1',
    "deep": '"deep": ' + '[{"a":' * 550 + "1" + "}]" * 550,
    "long number": '"number": ' + "9" * 1100,
    "nested": '"nested": ' + "[" * 12 + "]" * 12,
}

scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
values = st.recursive(
    scalars,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=4,
)
objects = st.dictionaries(st.sampled_from(FIELDS) | st.text(), values, max_size=6)
elements = values | st.builds(
    lambda match_id, fields: {"match_id": match_id} | fields, st.integers(), objects
)


def test_lines_are_parsed_as_strict_json(spark):
    lines_df = make_df(
        spark,
        "dataset_lines",
        [{"line_no": line_no, "line_text": text} for line_no, text in enumerate(TEXTS)],
    )
    parsed_df = (
        records.parse_lines(lines_df)
        .where("match_id IS NOT NULL")
        .select("line_no", *FIELDS)
    )
    expected = (
        (line_no, by_hand.read_record(by_hand.parse_json(text)))
        for line_no, text in enumerate(TEXTS)
    )
    assert_same_rows(
        collect_tuples(parsed_df),
        [(line_no, *match.values()) for line_no, match in expected if match],
    )


@pytest.mark.parametrize("extreme", [None, *EXTREMES])
def test_batch_files_are_parsed_as_strict_json(spark, extreme):
    last_record = '{"match_id": 7, %s}' % EXTREMES.get(extreme, '"plain": 1')
    files = [
        stored_file(f"{i}.json", f"[{text}, {last_record}]")
        for i, text in enumerate(TEXTS)
    ]
    expected = [
        (file["file_name"], position, *match.values())
        for file in files
        for position, match in enumerate(
            map(by_hand.read_record, by_hand.parse_json(file["payload"]) or [])
        )
        if match
    ]
    for parse in (records.stored_records, records.whole_records):
        parsed_df = parse(make_df(spark, "stored_files", files))
        assert_same_rows(
            collect_tuples(parsed_df.select("file_name", "element_no", *FIELDS)),
            expected,
        )


def test_typical_json_does_not_use_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(documents, "members", stop)
    valid_texts = [text for text in TEXTS if by_hand.parse_json(text)]
    files_df = make_df(
        spark,
        "stored_files",
        [stored_file("1.json", "[%s, null, -1.5, []]" % ",".join(valid_texts))],
    )
    raw_texts = [
        text
        for (text,) in collect_tuples(
            records.explode_file_elements(files_df).select("raw_text")
        )
    ]
    assert raw_texts == [*map(str.strip, valid_texts), "null", "-1.5", "[]"]


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*"[[]]{},,: \n1-.e", '"a":', '"a"', '"\\"', "null", "0"]),
        max_size=9,
    ).map("".join)
)
def test_fallback_parser_accepts_only_valid_json(body):
    for text in (f"[{body}]", f"{{{body}}}"):
        if (expected := by_hand.parse_json(text)) is None:
            pytest.raises(ValueError, members, text)
        else:
            parsed_members = [
                (key, json.loads(raw_text)) for key, raw_text in members(text)
            ]
            assert expected == (
                dict(parsed_members)
                if text[0] == "{"
                else [member for _, member in parsed_members]
            )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    batch=st.lists(elements, min_size=8, max_size=20),
    indent=st.sampled_from([None, 1]),
    escape=st.booleans(),
)
def test_parsed_records_have_typed_fields_and_retain_full_json(
    spark, batch, indent, escape
):
    files_df = make_df(
        spark,
        "stored_files",
        [stored_file("1.json", json.dumps(batch, indent=indent, ensure_ascii=escape))],
    )
    rows = {
        row["element_no"]: row for row in collect_dicts(records.whole_records(files_df))
    }
    assert sorted(rows) == [
        position
        for position, element in enumerate(batch)
        if by_hand.read_record(element)
    ]
    for position, row in rows.items():
        assert {field: row[field] for field in FIELDS} == by_hand.read_record(
            batch[position]
        )
        assert json.loads(row["record_json"]) == batch[position]
        assert "\n" not in row["record_json"] and "\r" not in row["record_json"]


def test_filtering_records_adds_no_extra_python_udf_evaluation(spark, capsys):
    files_df = make_df(
        spark,
        "stored_files",
        [stored_file("1.json", '[{"match_id": 1, "avg_rank_tier": 70}, 5]')],
    )
    filtered_df = records.whole_records(files_df).where("avg_rank_tier >= 60")
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_tuples(filtered_df.select("match_id", "record_json")) == [
        (1, '{"match_id": 1, "avg_rank_tier": 70}')
    ]
