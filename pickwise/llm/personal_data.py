"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds all candidate positions: at-signs, URI schemes, number prefixes, and keywords such as
'passport'. The parsers in ``identifiers`` run only at those positions to find and validate the full identifier.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from pickwise.llm.identifiers import ANCHORS, IdentifierMatch
from pickwise.llm.tasks import apply_text_udf

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "mailbox",
    "login",
    "ipv6",
    "mac",
    "iban",
    "account",
    "dial",
    "ssn",
    "passport",
    "street",
)

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_SPANS_SQL_TYPE = "array<struct<kind string, start bigint, end bigint>>"


def with_personal_data(docs: DataFrame, column: str = "personal_data") -> DataFrame:
    """Set ``column`` to the personal data spans in the full ``text``, preserving other columns. Does not shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Spans are sorted by
    start, with ties in ``KINDS`` order. The ``BASE_KINDS`` are detected by format alone: each is matched left to right
    without overlaps, and substrings of a candidate that fails validation are not retried. Different base kinds may
    overlap. A span of any other kind is never fully covered by base spans.

    Each row is scanned independently in linear time, including duplicate rows and rows with null ids. Null or empty
    text produces an empty list, and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan(texts)], pa.list_(_SPAN_ARROW_TYPE)
        )

    return docs.withColumn(
        column, apply_text_udf(make_valid_utf8("text"), scan_batch, _SPANS_SQL_TYPE)
    )


def redact_personal_data(text: Column, kinds: Collection[str] = KINDS) -> Column:
    """Replace each span of the given ``kinds`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null input returns null.
    """

    def redact_text(original: str | None, spans: list[IdentifierMatch]) -> str | None:
        parts, cursor = [], 0
        for kind, start, end in (span for span in spans if span.kind in kinds):
            if start >= cursor:
                parts += [original[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, original[cursor:]]) if parts else original

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact_text(*scanned) for scanned in _scan(texts)], pa.string()
        )

    return apply_text_udf(make_valid_utf8(text), redact_batch, "string")


def _scan(texts: pa.Array) -> Iterator[tuple[str | None, list[IdentifierMatch]]]:
    """Yield each text with its sorted personal data spans."""
    automaton = ahocorasick.Automaton()
    for parser, anchors in ANCHORS.items():
        for anchor in anchors:
            automaton.add_word(
                anchor, (*automaton.get(anchor, ()), (parser, len(anchor)))
            )
    automaton.make_automaton()

    for text, lowercased in zip(
        texts.to_pylist(), pc.ascii_lower(texts).fill_null("").to_pylist()
    ):
        spans, min_starts = [], {}
        for last, parsers in automaton.iter(lowercased):
            for parser, anchor_length in parsers:
                start = last + 1 - anchor_length
                min_start = min_starts.get(parser, 0)
                if start >= min_start and (
                    match := parser(text, start, last + 1, min_start)
                ):
                    min_starts[parser] = match.end
                    spans += [match] if match.kind else []
        yield text, _deduplicate_spans(spans, len(lowercased)) if spans else spans


def _deduplicate_spans(
    spans: list[IdentifierMatch], text_length: int
) -> list[IdentifierMatch]:
    """Drop non-base spans that are fully covered by higher-priority spans, and sort the rest by start."""
    deduplicated = []
    is_covered = bytearray(text_length)
    for span in sorted(spans, key=lambda span: KINDS.index(span.kind)):
        if span.kind in BASE_KINDS or not all(is_covered[span.start : span.end]):
            deduplicated.append(span)
            is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(deduplicated, key=lambda span: span.start)
