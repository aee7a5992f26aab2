"""Tests for reading and writing WARC files, using synthetic pages and corrupt archives."""

import base64
import datetime as dt
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from pickwise.llm import queries, warc_records
from pickwise.llm.tables import TABLE_SCHEMAS
from pickwise.llm.warc import list_archives, read_archives, write_archives
from pickwise.llm.warc_records import (
    build_gzip_member,
    read_records,
    format_sha1_digest,
)
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)
from tests.llm.samples import make_df, write_tables

WARC_LIKE_HTML = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00</p>"
PAGES = [
    (5, "http://a.example/5", WARC_LIKE_HTML),
    (3, "http://a.example/3 x\r\nWARC-Type: evil", WARC_LIKE_HTML),
    (3, "http://a.example/3", WARC_LIKE_HTML),
    (None, "http://a.example/ü", WARC_LIKE_HTML),
    (None, "http://a.example/alone", "alone"),
    (8, None, None),
    (-7, "", ""),
    (9, "http://a.example/long", random.Random(1).randbytes(1_500_000).hex()),
    (9, "http://a.example/same-id", "other"),
]


def reference_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            {
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "")
            }
            - {None},
            default=None,
        )
        is_revisit = len(payload) >= min_revisit_bytes and canonical_id not in (
            None,
            page_id,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )


def read(*members):
    return list(read_records(io.BytesIO(b"".join(members))))


def test_edge_case_and_sample_pages_round_trip(spark, tmp_path, tiny_dir):
    pages = PAGES + [
        (page["page_id"] + 100, page["url"], page["html"])
        for page in read_table_rows(tiny_dir, "pages")
    ]
    assert_same_rows(
        collect_tuples(
            queries.archived_pages(spark, write_tables(tmp_path, pages=pages))
        ),
        reference_records(pages),
    )


def test_archives_use_one_gzip_member_per_record_and_deduplicate_payloads(
    spark, tmp_path
):
    archive_dir = tmp_path / "web archive"
    captured_at = dt.datetime(2024, 5, 1, 12, tzinfo=dt.UTC)
    manifest = write_archives(
        make_df(spark, PAGES, TABLE_SCHEMAS["pages"]),
        archive_dir,
        1,
        archive_bytes=600,
        captured_at=captured_at,
    )
    records = collect_dicts(read_archives(list_archives(spark, archive_dir)))
    assert (
        sum(count for (count,) in collect_tuples(manifest.select("n_records")))
        == len(records)
        > manifest.count()
        > 3
    )
    expected = zip(
        reference_records(PAGES, 1), ((html or "").encode() for _, _, html in PAGES)
    )
    assert_same_rows(
        [(row["page_id"], row["record_type"], row["payload"]) for row in records],
        [
            (row[0], row[3], payload if row[3] == "response" else b"")
            for row, payload in expected
        ],
    )
    assert {"about:blank", "http://a.example/3%20x%0D%0AWARC-Type:%20evil"} < {
        row["url"] for row in records
    }

    responses = {
        dict(row["headers"])["warc-record-id"]: row["page_id"]
        for row in records
        if not row["refers_to"]
    }
    for row in records:
        headers = dict(row["headers"])
        content = (archive_dir / Path(row["archive"]).name).read_bytes()
        assert gzip.decompress(
            content[row["offset"] : row["offset"] + row["size"]]
        ).startswith(b"WARC/1.1\r\n")
        assert (row["fault"], headers["warc-date"]) == (None, "2024-05-01T12:00:00Z")
        assert responses.get(headers.get("warc-refers-to")) == row["refers_to"]


@pytest.mark.parametrize("step_bytes", [1, 7, 8192])
def test_reports_corrupt_records_and_continues_reading(monkeypatch, step_bytes):
    monkeypatch.setattr(warc_records, "_STEP_BYTES", step_bytes)
    monkeypatch.setattr(warc_records, "_READ_BYTES", 50)
    valid = build_gzip_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": format_sha1_digest(b"hello")},
        b"hello",
    )

    def make_corrupt_member(old, new):
        return gzip.compress(gzip.decompress(valid).replace(old, new), mtime=0)

    cases = [
        (make_corrupt_member(b"hello", b"jello"), "bad_block_digest"),
        (
            build_gzip_member(
                {"WARC-Payload-Digest": format_sha1_digest(b"other")}, b"hello"
            ),
            "bad_payload_digest",
        ),
        (make_corrupt_member(b"Length: 5", b"Length: 4"), "bad_length"),
        (make_corrupt_member(b"Length: 5", b"Length: 6"), "bad_length"),
        (make_corrupt_member(b"Length: 5", b"Length: five"), "bad_header"),
        (make_corrupt_member(b"WARC/1.1", b"HTTP/1.1"), "bad_header"),
        (valid[:-6] + b"\0" * 6, "bad_gzip"),
        (b"no gzip at all", "bad_gzip"),
    ]
    records = read(
        *(member for corrupt, _ in cases for member in (corrupt, valid)), valid[:-9]
    )
    assert [record.fault for record in records] == [
        *(f for _, fault in cases for f in (fault, None)),
        "truncated",
    ]
    assert all(
        prev.offset + prev.size == curr.offset
        for prev, curr in zip(records, records[1:])
    )


def test_reads_records_from_other_warc_writers():
    digest = hashlib.sha256(b"ab").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: one\r\n\ttwo\r\nWARC-Block-Digest: SHA-256:{digest}"
    (record,) = read(
        gzip.compress(f"{header}\r\ncontent-length: 2\r\n\r\nab\r\n\r\n".encode())
    )
    assert (record.fault, record.payload, record.headers["note"]) == (
        None,
        b"ab",
        "one two",
    )


def test_empty_table_and_empty_file_yield_no_records(spark, tmp_path):
    assert (
        collect_tuples(queries.archived_pages(spark, write_tables(tmp_path)))
        == read()
        == []
    )


def test_very_long_header_round_trips():
    url = "http://a.example/" + "x" * 18 * 2**20
    (record,) = read(build_gzip_member({"WARC-Target-URI": url}, b"hello"))
    assert (record.fault, record.payload) == (None, b"hello") and record.headers[
        "warc-target-uri"
    ] == url
