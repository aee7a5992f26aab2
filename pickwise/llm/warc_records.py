"""Serialize, read and verify WARC records (ISO 28500) stored as gzip members."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**20
# The compression ratio is at most about 1000:1, so this bounds the output of each decompression step.
_STEP_BYTES = 2**13
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class WarcRecord:
    """A parsed gzip member of ``size`` bytes at ``offset``. Header names are lowercase; ``fault`` is None if valid."""

    offset: int
    size: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    fault: str | None = None


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting None ``headers`` and adding the length and digest of ``block``."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing, malformed or out of range."""
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable stream in order, keeping one in memory at a time.

    An unreadable member yields a record with ``fault`` set, and reading resumes at the next gzip header.
    """
    source, offset = _BufferedReader(stream), 0
    while source.at(offset, 1):
        try:
            headers, block, end = _read_member(source, offset)
        except _CorruptRecordError as error:
            end = source.find(_GZIP_MAGIC, offset + 1)
            yield WarcRecord(offset, end - offset, fault=str(error))
        else:
            yield _verify_record(offset, end - offset, headers, block)
        offset = end


class _CorruptRecordError(Exception):
    pass


class _BufferedReader:
    """Random-access reader that serves small reads from a large buffer."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._start = 0
        self._data = b""

    def at(self, offset: int, size: int) -> bytes:
        """Read up to ``size`` bytes at ``offset``. The result is empty only at EOF."""
        if not 0 <= offset - self._start < len(self._data):
            self._stream.seek(offset)
            self._start, self._data = offset, self._stream.read(_READ_BYTES)
        return self._data[offset - self._start : offset - self._start + size]

    def find(self, marker: bytes, offset: int) -> int:
        """Return the offset of the next occurrence of ``marker``, or the EOF offset if it is not found."""
        tail = b""
        while chunk := self.at(offset, _STEP_BYTES):
            if (index := (tail + chunk).find(marker)) >= 0:
                return offset - len(tail) + index
            offset = offset + len(chunk)
            tail = (tail + chunk)[1 - len(marker) :]
        return offset


def _read_member(
    source: _BufferedReader, offset: int
) -> tuple[dict[str, str], bytes, int]:
    """Decompress one gzip member and return its headers, block and end offset.

    Decompression stops early if the WARC prefix is invalid or the content exceeds its declared length.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    headers = None
    block_start = 0
    expected_size = math.inf
    while not decompressor.eof:
        compressed = source.at(offset, _STEP_BYTES)
        if not compressed:
            raise _CorruptRecordError("truncated")
        search_start = max(0, len(content) - len(_BLANK_LINE))
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("bad_gzip") from None
        offset += len(compressed) - len(decompressor.unused_data)
        if not b"WARC/".startswith(content[:5]):
            raise _CorruptRecordError("bad_header")
        if (
            headers is None
            and (header_end := content.find(_BLANK_LINE, search_start)) >= 0
        ):
            headers = _fields(content[:header_end])
            block_start = header_end + len(_BLANK_LINE)
            length = parse_int64(headers.get("content-length"))
            if length is None or length < 0:
                raise _CorruptRecordError("bad_header")
            expected_size = block_start + length + len(_BLANK_LINE)
        if len(content) > expected_size:
            break
    if headers is None:
        raise _CorruptRecordError("bad_header")
    if len(content) != expected_size or not content.endswith(_BLANK_LINE):
        raise _CorruptRecordError("bad_length")
    return headers, bytes(content[block_start : -len(_BLANK_LINE)]), offset


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_record(
    offset: int, size: int, headers: dict[str, str], block: bytes
) -> WarcRecord:
    http_headers, payload, fault = {}, block, None
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _fields(http_head)
    # These records don't contain the full payload, so their payload digest can't be verified.
    is_partial = (
        headers.get("warc-type") == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if not _matches_digest(block, headers.get("warc-block-digest")):
        fault = "bad_block_digest"
    elif not is_partial and not _matches_digest(
        payload, headers.get("warc-payload-digest")
    ):
        fault = "bad_payload_digest"
    return WarcRecord(offset, size, headers, http_headers, payload, fault)


def _matches_digest(content: bytes, expected_digest: str | None) -> bool:
    """Check ``content`` against a base32 or hex digest such as 'sha1:...'.

    A missing digest always passes, and an unknown algorithm always fails.
    """
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
