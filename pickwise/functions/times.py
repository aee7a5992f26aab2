"""Conversions between dates, timestamps and epoch seconds. All use UTC, regardless of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    unix_date,
    unix_micros,
)

SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def midnight_epoch_seconds(day: Column) -> Column:
    """Convert a date to epoch seconds at 00:00 UTC."""
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY


def epoch_seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds, rounding down."""
    return floor((timestamp - expr(_EPOCH)).cast("decimal(20, 6)")).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return ((timestamp - expr(_EPOCH)).cast("decimal(20, 6)") * 1_000_000).cast(
        "bigint"
    )


def to_naive_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Convert a datetime to a UTC TIMESTAMP_NTZ literal for comparison with table timestamps."""
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def in_period(
    timestamp: Column, since: dt.datetime | None, cutoff: dt.datetime | None
) -> Column:
    """Check that a timestamp is in the half-open interval ``[since, cutoff)``. None means unbounded."""
    meets_lower_bound = (
        lit(True) if since is None else timestamp >= timestamp_literal(since)
    )
    return (
        meets_lower_bound
        if cutoff is None
        else meets_lower_bound & (timestamp < timestamp_literal(cutoff))
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time zone-aware timestamp to the UTC TIMESTAMP_NTZ representation used by the tables."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
