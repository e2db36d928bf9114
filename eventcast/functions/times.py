"""Time expressions: ISO text to instants, epoch conversions and bar edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def parse_instant(col: Column | str) -> Column:
    """ISO-8601 text (``Z``, ``+00:00`` or fractional seconds) to a timestamp.

    Empty or unparseable text gives NULL instead of failing the job, and so does a time of
    day without a date, which Spark would place on the current one.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\s*\d{4}"), c.try_cast("timestamp"))


def latest_instant(df: DataFrame, column: str) -> Column | None:
    """The greatest ``column`` of ``df`` as a constant, or None without any.

    It travels as a number: a Python datetime would pass through the time zone of the machine
    that starts the job.
    """
    latest = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if latest is None else F.timestamp_micros(F.lit(latest))


def minutes_before(ts: Column, minutes: Column | int) -> Column:
    """``ts`` minus a whole number of minutes."""
    m = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_micros(F.unix_micros(ts) - m.cast("long") * MICROS_PER_MINUTE)


def bar_end(ts: Column, period_minutes: Column | int) -> Column:
    """End of the bar of ``period_minutes`` holding ``ts``: ``ts`` rounded up to the period.

    Bars cover ``(end - period, end]``, so an instant exactly on a boundary
    belongs to the bar that ends there. Integer arithmetic on epoch microseconds.
    """
    p = F.lit(period_minutes) if isinstance(period_minutes, int) else period_minutes
    step = p.cast("long") * MICROS_PER_MINUTE
    us = F.unix_micros(ts)
    return F.timestamp_micros(us + F.pmod(-us, step))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    d = F.unix_micros(end) - F.unix_micros(start)
    return ((d - F.pmod(d, F.lit(MICROS_PER_MINUTE))) / MICROS_PER_MINUTE).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of ``ts``, rounded down."""
    return F.unix_seconds(ts)
