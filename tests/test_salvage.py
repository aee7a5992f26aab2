"""Tests for recovering records from corrupt files. The corrupt files are synthetic."""

import json

import pytest

from pickwise.operators.splitters import leading_elements
from pickwise.plans.salvage import salvage
from pickwise.queries.store import salvage_damaged_batches
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    make_df,
    record,
    stored_file,
    read_table_rows,
    collect_tuples,
)


def reference_elements(payload):
    remaining = payload.lstrip(" \t\r\n")
    decoder = json.JSONDecoder(parse_constant=int)
    if not remaining.startswith("["):
        return None
    elements = []
    while remaining.startswith("," if elements else "["):
        remaining = remaining[1:].lstrip(" \t\r\n")
        try:
            element, end = decoder.raw_decode(remaining)
        except ValueError:
            break
        elements = [*elements, element]
        remaining = remaining[end:].lstrip(" \t\r\n")
    return elements


def test_file_truncated_at_any_offset_yields_only_complete_elements():
    full_payload = ' [{"match_id": 1, "a": [{"match_id": 2}, "]}\\""]} ,\n"x,y", null, [3], -1.5e3, {}]'
    for payload in [full_payload[:end] for end in range(2, len(full_payload))] + [
        f"{full_payload}, 4",
        "[1,,2]",
        "[{} {}]",
        "[NaN, {}]",
    ]:
        assert list(map(json.loads, leading_elements(payload))) == reference_elements(
            payload
        )
    nested_record = '{"match_id": 1, "a": ' + "[" * 5000 + "]" * 5000 + "}"
    assert list(leading_elements(f"[{nested_record},{nested_record[:-1]}")) == [
        nested_record
    ]
    with pytest.raises(ValueError):
        list(leading_elements('{"error": []}'))


def test_salvage_report_matches_reference_implementation(spark, any_dir):
    payloads = {
        file["file_name"]: file["payload"]
        for file in read_table_rows(any_dir, "stored_files")
    }
    records_by_file = {
        name: by_hand.parse_stored_records(name, payload)
        for name, payload in payloads.items()
        if name != "cache.json"
    }
    stored_ids = {
        match_id
        for records in records_by_file.values()
        for _, match_id, _ in records or []
    }
    expected = []
    for name in (name for name, records in records_by_file.items() if records is None):
        elements = reference_elements(payloads[name])
        expected += [
            (
                name,
                position,
                "recovered",
                element["match_id"],
                element["match_id"] not in stored_ids,
                by_hand.canonicalize(element),
            )
            for position, element in enumerate(elements or [])
            if by_hand.read_record(element)
        ] or [
            (name, -1, "failed" if elements is None else "no_records", None, None, None)
        ]
    rows = collect_tuples(salvage_damaged_batches(spark, any_dir))
    assert_same_rows(
        [(*row, by_hand.canonicalize(text)) for *row, text in rows], expected
    )


def test_salvage_handles_custom_splitter_errors_at_any_file_or_element(spark, tmp_path):
    def parse_json_lines(payload):
        return map(json.loads, payload.splitlines())

    files = [
        stored_file("1.json", [record(1)]),
        stored_file("2.json", '{"match_id": 1}\n7\n{"match_id": 2, "more": [true]}'),
        stored_file("3.json", '{"match_id": 3}\n{"match'),
        stored_file("4.json", "error"),
        stored_file("5.json", ""),
    ]
    result = salvage(make_df(spark, "stored_files", files), tmp_path, parse_json_lines)
    assert sorted(collect_tuples(result.report())) == [
        ("2.json", 0, "recovered", 1, False, '{"match_id": 1}'),
        ("2.json", 2, "recovered", 2, True, '{"match_id": 2, "more": [true]}'),
        ("3.json", 0, "recovered", 3, True, '{"match_id": 3}'),
        ("4.json", -1, "failed", None, None, None),
        ("5.json", -1, "no_records", None, None, None),
    ]
    reasons = {
        row["file_name"]: (row["reason"] or "").partition(":")[0]
        for row in read_table_rows(tmp_path, "rejects")
    }
    assert reasons == {
        "3.json": "JSONDecodeError",
        "4.json": "JSONDecodeError",
        "5.json": "",
    }
