"""Timestamp expressions for the feeds' own time formats. All results are UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of broker server times, e.g. 1/2/2024 9:15:00 AM (no leading zeros).
ORDER_TIME_FORMAT = "M/d/yyyy h:mm:ss a"
# Marker the broker writes as the close time of an order that is still open.
OPEN_ORDER_MARKER = "1/1/0001 12:00:00 AM"
# Broker server time runs this many hours ahead of UTC, with no daylight saving.
SERVER_HOURS_AHEAD = 8
# ISO-8601 with a UTC offset, e.g. 2025-01-01T02:30:00.000+02:00; seconds and their fraction may be missing.
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSS]XXX"


def quote_timestamp(date: Column | str, time: Column | str) -> Column:
    """Packed ``yyyyMMdd`` date and ``HHmmss`` time (no leading zeros) to a UTC timestamp.

    Built by integer arithmetic rather than string formatting: 100 is 00:01:00, 93000 is 09:30:00.
    Impossible dates or times give NULL.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    return F.try_make_timestamp(
        (d / 10000).cast("int"),
        ((d / 100) % 100).cast("int"),
        (d % 100).cast("int"),
        (t / 10000).cast("int"),
        ((t / 100) % 100).cast("int"),
        (t % 100).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def order_timestamp(text: Column | str, hours_ahead: int = SERVER_HOURS_AHEAD) -> Column:
    """Broker server time text to UTC: parse, then subtract the fixed server offset."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(c, F.lit(ORDER_TIME_FORMAT))
    return parsed - F.make_dt_interval(F.lit(0), F.lit(hours_ahead))


def is_open_order(close_time: Column | str) -> Column:
    """True when the close time is the broker's still-open marker."""
    c = F.col(close_time) if isinstance(close_time, str) else close_time
    return c.contains(OPEN_ORDER_MARKER)


def offset_to_utc(text: Column | str) -> Column:
    """ISO-8601 text with a UTC offset to the UTC instant, with or without seconds and milliseconds."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c, F.lit(ISO_OFFSET_FORMAT))


def hour_ending(ts: Column | str) -> Column:
    """The hour bucket labelled by its end: floor to the hour, then always add one hour.

    10:00:00 falls in 11:00 and 09:59:59 in 10:00, so bucket h covers [h - 1 h, h).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c) + F.expr("INTERVAL 1 HOUR")


def hour_from(ts: Column | str) -> Column:
    """The first full hour that is not before ``ts``: 10:00:00 stays, 10:00:01 becomes 11:00."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c + F.expr("INTERVAL '0 00:59:59.999999' DAY TO SECOND"))


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``."""
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("long")


def hour_literal(text: str) -> Column:
    """A UTC timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp(F.lit(text))
