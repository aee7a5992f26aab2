"""Split payloads with a user-supplied function, for files that the strict JVM parser rejects."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf, make_valid_utf8

from pickwise.operators.exact_json import WHITESPACE, iter_members

# Maps a file's text to its elements, each a JSON string or any other JSON-serializable value.
Splitter = Callable[[str], Iterable[object]]

_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "element_no": pa.int32(),
        "text": pa.string(),
        "failure": pa.string(),
    }
)
_BATCH_ROWS = 4096


def leading_elements(payload: str) -> Iterator[str]:
    """Yield the source text of each complete element of a JSON array, stopping at the first parse error, if any."""
    if not payload.lstrip(WHITESPACE).startswith("["):
        raise ValueError("the payload doesn't begin with an array")
    with suppress(ValueError):
        yield from (source for _, source in iter_members(payload))


def split_files(files: DataFrame, splitter: Splitter) -> DataFrame:
    """Apply ``splitter`` to each payload, returning file_name, a 0-based ``element_no`` and ``text`` per element.

    If the splitter raises, the elements already yielded are kept, and an error row is added with element_no -1 and the
    ``failure``. The splitter runs as an Arrow UDTF on each partition of ``files``, without a shuffle.
    """

    def generate_rows(file_name: str, payload: str) -> Iterator[tuple]:
        try:
            for element_no, element in enumerate(splitter(payload)):
                yield file_name, element_no, (
                    element if isinstance(element, str) else json.dumps(element)
                ).encode(), None
        except Exception as error:
            yield file_name, -1, None, f"{type(error).__name__}: {error}".encode(
                errors="replace"
            )

    @arrow_udtf(
        returnType="file_name string, element_no int, text string, failure string"
    )
    class SplitPayloads:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            file_payloads = zip(batch["file_name"].to_pylist(), batch["payload"])
            for rows in batched(
                (
                    row
                    for name, text in file_payloads
                    for row in generate_rows(name, text.as_py())
                ),
                _BATCH_ROWS,
            ):
                yield pa.table(list(map(list, zip(*rows))), schema=_SCHEMA)

    return SplitPayloads(
        files.select("file_name", make_valid_utf8("payload").alias("payload")).asTable()
    )
