"""Reader for the match API's paginated listing, which returns matches newest first."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pickwise.functions.times import utc_now
from pickwise.operators.records import parse_lines
from pickwise.schemas import RECORD_FIELDS
from pickwise.session import materialize

# Returns the matches with the highest ids below a cursor, or the newest for None. An empty page ends the listing.
PageReader = Callable[[int | None], Sequence[dict]]

_TIMEOUT_SECONDS = 60


def make_http_page_reader(
    url: str, retry_delays: Sequence[float] = (1, 5, 30, 60)
) -> PageReader:
    """Create a page reader for a ``url`` that returns a JSON array, such as ``https://host/matches?below={cursor}``.

    ``{cursor}`` is left empty for the newest page. Failed requests are retried after each of the ``retry_delays`` to
    wait out rate limits. Once retries are exhausted the task fails: an error must never be mistaken for the end of
    the listing.
    """

    def fetch_page(cursor: int | None) -> Sequence[dict]:
        with urlopen(
            url.replace("{cursor}", "" if cursor is None else str(cursor)),
            timeout=_TIMEOUT_SECONDS,
        ) as response:
            page = json.load(response)
        if not isinstance(page, list):
            raise ValueError(
                f"the answer for the cursor {cursor} is no page: {page!r:.200}"
            )
        return page

    def fetch_page_with_retries(cursor: int | None) -> Sequence[dict]:
        for delay in retry_delays:
            try:
                return fetch_page(cursor)
            except (OSError, ValueError):
                time.sleep(delay)
        return fetch_page(cursor)

    if "{cursor}" not in url:
        raise ValueError("the listing's address needs a {cursor} placeholder")
    return fetch_page_with_retries


def read_listing(
    spark: SparkSession,
    read_page: PageReader,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    tasks: int = 8,
) -> DataFrame:
    """Fetch matches with ids strictly between the bounds, as feed rows that include the full ``record_json``.

    The id range is split into ``tasks`` subranges, each paginated by its own task, so requests run concurrently.
    The result is materialized in the scratch directory so that downstream steps never call the API again.
    """
    lower_bound = lower_bound or 0
    if upper_bound is None:
        upper_bound = (
            max((match["match_id"] for match in read_page(None)), default=lower_bound)
            + 1
        )
    boundaries = [
        lower_bound + (upper_bound - 1 - lower_bound) * index // tasks
        for index in range(tasks + 1)
    ]

    def fetch_id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            stop_id, cursor = boundaries[index], boundaries[index + 1] + 1
            while page := [
                match
                for match in read_page(cursor)
                if stop_id < match["match_id"] < cursor
            ]:
                yield pa.record_batch(
                    {
                        "line_text": list(map(json.dumps, page)),
                        "fetched_at": [utc_now()] * len(page),
                    }
                )
                cursor = min(match["match_id"] for match in page)

    lines_df = spark.range(0, tasks, numPartitions=tasks).mapInArrow(
        fetch_id_ranges, "line_text string, fetched_at timestamp_ntz"
    )
    matches_df = parse_lines(lines_df, RECORD_FIELDS).withColumnRenamed(
        "line_text", "record_json"
    )
    return materialize(
        matches_df.select(*RECORD_FIELDS, "fetched_at", "record_json"), "listing"
    )
