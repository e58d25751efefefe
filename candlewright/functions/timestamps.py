"""Timestamp expressions.  All times are UTC; the session must be in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewright.grains import Grain

# The wire format of every time in tick and candle payloads.
WIRE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
# The same shape as a regular expression, so that only this exact text parses.
WIRE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_utc(time: dt.datetime) -> dt.datetime:
    """A time with its zone; one without is UTC, whatever the machine's zone.

    Spark takes a Python time without a zone as local time of the process.
    """
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def parse_wire_timestamp(c: Column) -> Column:
    """Text in exactly ``yyyy-MM-dd'T'HH:mm:ss.SSS`` to a timestamp, else null."""
    return F.when(c.rlike(WIRE_REGEX), F.try_to_timestamp(c, F.lit(WIRE_PATTERN)))


def format_wire_timestamp(c: Column) -> Column:
    """A timestamp as wire text, ``yyyy-MM-dd'T'HH:mm:ss.SSS``."""
    return F.date_format(c, WIRE_PATTERN)


def hour_minute_label(c: Column) -> Column:
    """``HH:mm`` on a 24-hour clock, for chart labels."""
    return F.date_format(c, "HH:mm")


def floor_micros(c: Column, micros: int, offset_micros: int = 0) -> Column:
    """Floor a timestamp to a multiple of ``micros`` since the epoch (plus an offset)."""
    us = F.unix_micros(c) - F.lit(offset_micros)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)) + F.lit(offset_micros))


def window_start(c: Column, g: Grain) -> Column:
    """Start of the grain's window holding ``c``; windows are half-open."""
    if g.kind == "fixed":
        return floor_micros(c, g.micros)
    if g.kind == "week":
        return F.date_trunc("week", c)  # ISO weeks: Monday 00:00
    if g.kind == "month":
        return F.date_trunc("month", c)
    raise ValueError(g.kind)


def window_end(start: Column, g: Grain) -> Column:
    """End of the window that starts at ``start``."""
    if g.kind == "month":
        return F.add_months(start, 1).cast("timestamp")
    return start + F.make_dt_interval(mins=F.lit(g.minutes))


def shift(c: Column, g: Grain, n: int) -> Column:
    """``c`` moved by ``n`` grains (negative moves back)."""
    if g.kind == "month":
        return F.add_months(c, n).cast("timestamp")
    return c + F.make_dt_interval(mins=F.lit(g.minutes * n))


def is_aligned(c: Column, g: Grain) -> Column:
    """True when ``c`` is a window start of the grain."""
    return c == window_start(c, g)


def lag_millis(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")
