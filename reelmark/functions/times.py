"""Date and timestamp helpers.

All timestamps are stored as TIMESTAMP_NTZ in UTC. These functions never convert through the
session time zone, so results do not depend on it.
"""

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Source timestamps are signed 32-bit epoch seconds. Larger values are milliseconds or invalid.
MAX_EPOCH_SECONDS = 2**31 - 1

DATE_FORMATS = ("yyyy-MM-dd", "d-MMM-yyyy")

# Strict regex for each date format field, because Spark's parser alone is too lenient.
_DATE_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": "[A-Za-z]+",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d{2}",
    "M": r"\d{1,2}",
    "dd": r"\d{2}",
    "d": r"\d{1,2}",
}

_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2})(?:\+00:00)?\z"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    if dt.tzinfo is None:
        return dt
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def format_month(dt: datetime) -> str:
    """Format a datetime as ``yyyy-MM``, matching :func:`month_key`."""
    return dt.isoformat()[:7]


def format_path_timestamp(dt: datetime) -> str:
    """Format a datetime as a path-safe string that ``datetime.fromisoformat`` can parse."""
    return (
        to_naive_utc(dt)
        .isoformat(timespec="microseconds")
        .replace("-", "")
        .replace(":", "")
    )


def timestamp(dt: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(dt and to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def date_format_to_regex(date_format: str) -> str:
    """Convert a date format to an anchored regex. Raise ``ValueError`` for unsupported fields."""

    def get_field_regex(match: re.Match) -> str:
        if match[0] not in _DATE_FIELDS:
            raise ValueError(
                f"a date format may use {list(_DATE_FIELDS)}, not {match[0]!r}"
            )
        return _DATE_FIELDS[match[0]]

    return rf"\A{re.sub(r'([A-Za-z])\1*', get_field_regex, re.escape(date_format))}\z"


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date to a midnight timestamp using the first matching format, or return null."""
    candidates = [
        F.when(text.rlike(date_format_to_regex(f)), F.try_to_date(text, f))
        for f in formats
    ]
    return F.coalesce(*candidates).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing ``T`` and ``+00:00``. Return null for other input."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether a value is within the valid range of Unix epoch seconds."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def from_epoch(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp. Out-of-range values become null."""
    return timestamp(EPOCH) + F.when(is_valid_epoch(seconds), seconds) * F.expr(
        "INTERVAL 1 SECOND"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return F.floor(_exact_seconds(end - start)).cast("bigint")


def as_naive(ts: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return timestamp(EPOCH) + F.unix_micros(ts) * F.expr("INTERVAL 1 MICROSECOND")


def as_utc(ts: Column) -> Column:
    """Convert a naive UTC timestamp to a timezone-aware one, as ``withWatermark`` requires."""
    return F.timestamp_seconds(_exact_seconds(ts - timestamp(EPOCH)))


def month_key(ts: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring_index(ts.cast("date").cast("string"), "-", 2)


def month_start(ts: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(ts.cast("date"), "month")


def month_number(date: Column) -> Column:
    """Return a sequential month index for computing ranges and differences."""
    return F.year(date) * 12 + F.month(date)


def week_start(ts: Column) -> Column:
    """Return the date of the Sunday on which the load week starts."""
    return F.date_sub(F.next_day(ts.cast("date"), "Sunday"), 7)


def week_end(ts: Column) -> Column:
    """Return the exclusive end of the load week: 00:00 on the following Sunday."""
    return F.next_day(ts.cast("date"), "Sunday").cast("timestamp_ntz")


def _exact_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)")
