"""Time arithmetic and publish timestamp parsing, independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SITE_UTC_OFFSET = "+07:00"

# Timestamp formats used by sites, in priority order, as (regex, ISO 8601 replacement template) pairs.
ISO_FORMAT = (
    r"(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?))",
    "$1",
)
LOCAL_FORMATS = (
    (
        r"(\d{1,2})/(\d{1,2})/(\d{4})(?:,\s*|\s+)(\d{1,2}):(\d\d)",
        "$3-$2-$1T$4:$5:00" + SITE_UTC_OFFSET,
    ),
    (
        r"(\d\d):(\d\d)\s*-\s*(\d\d)/(\d\d)/(\d{4})",
        "$5-$4-$3T$1:$2:00" + SITE_UTC_OFFSET,
    ),
    (r"(\d{4}-\d\d-\d\d)\s+(\d\d:\d\d:\d\d)", "$1T$2" + SITE_UTC_OFFSET),
)


def instant_ms(iso_timestamp: str | None = None) -> int:
    """Convert an ISO timestamp (default: now) to epoch milliseconds, assuming UTC if it has no offset."""
    dt = (
        datetime.datetime.fromisoformat(iso_timestamp)
        if iso_timestamp
        else datetime.datetime.now(datetime.UTC)
    )
    return round(dt.replace(tzinfo=dt.tzinfo or datetime.UTC).timestamp() * 1000)


def extract_timestamp(
    text: Column, formats: tuple[tuple[str, str], ...] = (ISO_FORMAT, *LOCAL_FORMATS)
) -> Column:
    """Extract an ISO timestamp string using the first format that matches anywhere in the text.

    Returns null if no format matches. The date is not validated.
    """
    return F.coalesce(
        *(
            F.regexp_replace(F.regexp_substr(text, F.lit(pattern)), pattern, template)
            for pattern, template in formats
        )
    )


def iso_to_millis(iso_timestamp: Column) -> Column:
    """Convert an ISO timestamp with an offset to epoch milliseconds, or null if the date or time is invalid."""
    with_seconds = F.regexp_replace(iso_timestamp, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.unix_millis(with_seconds.try_cast("timestamp"))


def period_index(epoch_ms: Column, period_ms: int) -> Column:
    """Return the index of the fixed-length time bucket containing a timestamp, counted from the epoch."""
    return F.floor(epoch_ms / period_ms)


def minute_start(epoch_minute: Column) -> Column:
    """Convert minutes since the epoch to the timestamp at the start of that minute."""
    return F.timestamp_seconds(epoch_minute * 60)


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_day = period_index(epoch_ms, DAY_MS)
    return F.when(
        epoch_day.between(-719_162, 2_932_896),
        F.date_from_unix_date(epoch_day.cast("int")),
    )


def hours_before(epoch_ms: Column, now_ms: int) -> Column:
    """Return the fractional hours from ``epoch_ms`` to ``now_ms``, negative for future timestamps."""
    return (now_ms - epoch_ms.cast("double")) / HOUR_MS
