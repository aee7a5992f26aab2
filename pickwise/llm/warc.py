"""Write web pages to WARC archives with payload deduplication, and read archives back, one task per file."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pickwise.llm.warc_records import (
    WarcRecord,
    build_gzip_member,
    read_records,
    format_sha1_digest,
    parse_int64,
)
from pickwise.operators.joins import join_summary
from pickwise.session import repartition_by_row_count, write_table
from pickwise.sources.folders import Folder

RECORD_SCHEMA = (
    "archive string, offset bigint, size bigint, record_type string, page_id bigint, refers_to bigint, url string,"
    " payload_bytes bigint, payload_digest string, payload binary, headers map<string, string>, fault string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 * 2**20
_RECORD_BYTES = 2**11
_ARCHIVES_PER_TASK = 2


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 2**20,
    captured_at: dt.datetime | None = None,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to files of about ``archive_bytes`` under ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id is written as a response
    record and the rest as revisit records. Returns a manifest with each file's ``archive``, ``n_records`` and
    ``n_bytes``. The manifest is also written to ``path``/manifest.parquet, which must not already exist, and excludes
    orphaned files from failed tasks.

    Null html is written as an empty payload and a null url as 'about:blank'. Spaces and control characters in urls are
    percent-encoded. Duplicate rows get the same record type, so rows tied for the lowest id are all responses. Null
    ids rank last and are never referenced by a revisit. Other columns are ignored, and empty input produces no
    archives. There is no length limit on the html or the url.
    """
    folder = Folder.at(pages.sparkSession, path)
    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    df = pages.select(
        col("page_id").cast("bigint"), make_valid_utf8("url").alias("url"), payload
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    duplicates_df = (
        df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined_df = join_summary(df, duplicates_df, ["content"], how="left")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_page_member(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for group in _batch_by_size(
            ((member, len(member)) for member in members), archive_bytes
        ):
            content = b"".join(group)
            # Content-addressed file names ensure that a retried task overwrites only its own files.
            name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.gz"
            folder.write(name, content)
            entry = {
                "archive": [f"{folder.uri}/{name}"],
                "n_records": [len(group)],
                "n_bytes": [len(content)],
            }
            yield pa.record_batch(entry)

    indexed_df = joined_df.select(
        "page_id",
        "url",
        "payload",
        "first_id",
        monotonically_increasing_id().alias("row_no"),
    )
    manifest_df = indexed_df.mapInArrow(
        write_partition, "archive string, n_records bigint, n_bytes bigint"
    )
    return write_table(manifest_df, f"{folder.uri}/manifest.parquet")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the .warc.gz files under a directory or glob as an ``archive`` column, for archives without a manifest."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(str(path))
    )
    return files.select(col("path").alias("archive"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Stream and verify each file in the ``archive`` column, returning its records with ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records, whose own payload is
    empty. If ``payloads`` is False, payloads are verified but not returned.

    ``fault`` is null for a valid record and 'bad_block_digest' or 'bad_payload_digest' on a digest mismatch. Unreadable
    records have only their location and a fault of 'truncated', 'bad_gzip', 'bad_header' or 'bad_length'. A corrupt
    record never prevents later records from being read. Missing headers are null; null paths and empty files produce
    no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            uri, _, name = re.sub("^(file:)?/+", "file:///", archive).rpartition("/")
            with Folder(uri).open(name) as stream:
                rows = (
                    _record_to_row(archive, record, payloads)
                    for record in read_records(stream)
                )
                sized_rows = (
                    (row, _RECORD_BYTES + len(row["payload"] or b"")) for row in rows
                )
                for group in _batch_by_size(sized_rows, _BATCH_BYTES):
                    yield pa.RecordBatch.from_pylist(group, schema)

    return repartition_by_row_count(
        archives.select("archive").dropna(), _ARCHIVES_PER_TASK
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def _build_page_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None,
    row_no: int,
) -> bytes:
    digest = format_sha1_digest(payload)
    is_revisit = first_id is not None and first_id != page_id
    is_revisit_target = first_id is not None and first_id == page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            date, digest, page_id, None if is_revisit_target else row_no
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        response_id = _record_id(date, digest, first_id, None)
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": response_id,
            "Refers-To-Page-ID": first_id,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return build_gzip_member(
        headers, http_head.encode() + (b"" if is_revisit else payload)
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _record_to_row(archive: str, record: WarcRecord, payloads: bool) -> dict:
    headers = record.headers
    if headers.get("warc-type") == "revisit":
        payload_bytes = parse_int64(record.http_headers.get("content-length"))
    else:
        payload_bytes = None if record.payload is None else len(record.payload)
    return {
        "archive": archive,
        "offset": record.offset,
        "size": record.size,
        "record_type": headers.get("warc-type"),
        "page_id": parse_int64(headers.get("page-id")),
        "refers_to": parse_int64(headers.get("refers-to-page-id")),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": payload_bytes,
        "payload_digest": headers.get("warc-payload-digest"),
        "payload": record.payload if payloads else None,
        "headers": headers,
        "fault": record.fault,
    }


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches or exceeds ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
