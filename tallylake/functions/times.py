"""Helpers for timestamps, UTC dates and UTC hours, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions import ColumnOrName, as_column
from tallylake.functions.numbers import floor_divide

_ZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_COMMON_INSTANT_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_ZONE_PATTERN})\z"
)
_GENERAL_INSTANT_PATTERN = rf"\A(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?({_ZONE_PATTERN})\z"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with an offset or Z, returning null for any other input.

    A plain cast would also accept dates and timestamps without a zone, and would reject less common valid formats: no
    separators, no seconds, or a decimal comma. Those formats are normalized before casting.
    """
    text = as_column(text)
    with_separators = F.regexp_replace(
        text, _GENERAL_INSTANT_PATTERN, "$1-$2-$3T$4:$5:$6.$7\\0$8"
    )
    normalized = F.replace(with_separators, F.lit(":."), F.lit(":00."))
    return (
        F.when(text.rlike(_COMMON_INSTANT_PATTERN), text)
        .when(text.rlike(_GENERAL_INSTANT_PATTERN), normalized)
        .try_cast("timestamp")
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, truncated to seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_epoch_millis(millis: ColumnOrName) -> Column:
    """Format epoch milliseconds as a string like '2025-12-03 02:17:08 UTC', truncated to seconds."""
    return F.concat(
        utc_timestamp_ntz(F.timestamp_millis(millis)).cast("string"), F.lit(" UTC")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded toward negative infinity."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), 1_000_000)


def timestamp_or_now(timestamp: datetime | None = None) -> Column:
    """Return the given or current time as a literal, so task retries and later actions use the same value."""
    return F.lit(timestamp or datetime.now(UTC))
