"""Test that unknown keys and numeric precision are preserved from source to dataset. Edge-case records are synthetic."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
from pickwise.queries.store import collect_whole_records
from pickwise.sources.datasets import read_lines
from pickwise.streaming.store import compact_files, dataset_path
from tests import by_hand
from tests.helpers import (
    collect_dicts,
    record,
    read_table_rows,
    collect_tuples,
    write_tables,
)
from tests.test_records import EXTREMES

NUMBERS = '"numbers": [1e400, 1e-400, 12345678901234567.5, 0.1234567890123456789012345, -0.0, 1E+2]'
TEXTS = [
    f"{json.dumps(record(n))[:-1]}, {member}}}"
    for n, member in enumerate([NUMBERS, *EXTREMES.values()], 1)
]


def parse_json_exact(text):
    return json.loads(text, parse_float=Decimal)


def dataset(spark, path):
    lines = collect_tuples(read_lines(spark, path).select("line_text"))
    return sorted(
        (parse_json_exact(line) for (line,) in lines),
        key=lambda match: match["match_id"],
    )


def test_source_records_are_preserved_in_store_and_dataset(
    spark, awkward_dir, empty_dir, tmp_path
):
    texts = [
        *TEXTS,
        *(
            json.dumps(record(match_id, avg_rank_tier=match_id % 80))
            for match_id in range(6, 1100)
        ),
    ]
    lines = [
        {"file_name": "zz", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]
    lines += read_table_rows(awkward_dir, "dataset_lines")
    sorted_texts = (
        line["line_text"]
        for line in sorted(lines, key=lambda line: (line["file_name"], line["line_no"]))
    )
    parsed = (
        (by_hand.read_record(by_hand.parse_json(text)), text) for text in sorted_texts
    )
    latest_by_id = {match["match_id"]: (match, text) for match, text in parsed if match}

    rows = collect_dicts(
        collect_whole_records(spark, write_tables(tmp_path, {"dataset_lines": lines}))
    )
    rows.sort(key=lambda row: -row["match_id"])
    assert [row["match_id"] for row in rows] == sorted(latest_by_id, reverse=True)
    for index, row in enumerate(rows):
        match, text = latest_by_id[row["match_id"]]
        passes_filter = (
            by_hand.valid_draft(match) and (match["avg_rank_tier"] or 0) >= 60
        )
        split = (
            "train"
            if row["match_id"] % 1000 <= 800
            else "val" if row["match_id"] % 1000 <= 900 else "test"
        )
        assert row["file_name"] == f"{rows[index // 1000 * 1000]['match_id']}.json"
        assert (row["key_names"], parse_json_exact(row["stored_json"])) == (
            sorted(parse_json_exact(text)),
            parse_json_exact(text),
        )
        assert (row["split"], row["compacted_json"]) == (
            (split, row["stored_json"]) if passes_filter else (None, None)
        )
    assert collect_tuples(collect_whole_records(spark, empty_dir)) == []
