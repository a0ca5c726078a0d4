"""Time expressions that do not depend on the session time zone.

Days and hours are UTC.  They are derived from epoch arithmetic so an
executor in another zone computes the same boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
WINDOW_MS = 10_000  # summary window length: 10 seconds


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3_600)), F.lit(24)).cast("int")


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def parse_utc_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC; anything else gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def tumble(ts: Column, size_ms: int = WINDOW_MS) -> Column:
    """The epoch-aligned tumbling window ``[start, end)`` holding ``ts``.

    This is Spark's ``window`` struct, so in a stream the watermark of ``ts``
    carries over and windows are emitted once they close.
    """
    return F.window(ts, f"{size_ms} milliseconds")


def window_bounds(win: str = "win") -> list[Column]:
    """``stt`` and ``edt`` columns from a window struct column."""
    return [F.col(f"{win}.start").alias("stt"), F.col(f"{win}.end").alias("edt")]


def on_day(ts: Column, day: Column) -> Column:
    """``ts`` falls on the UTC calendar day ``day``."""
    start = day_start(day)
    return (ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY"))


def two_digit(n: Column) -> Column:
    """An integer as two-digit text, e.g. 9 -> '09'."""
    return F.lpad(n.cast("string"), 2, "0")
