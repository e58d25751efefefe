"""Order keys packed into one number.

Candles take open and close from the first and last tick in a given order.
``min_by``/``max_by`` with a numeric key plan as a hash aggregate, with a
partial aggregate before the shuffle; with a struct key they fall back to a
sort aggregate.  These keys pack a timestamp and a topic position into one
``decimal(38,0)`` that sorts exactly like the tuple.

Field widths: 18 digits of microseconds since 1200 BC (which holds every year
from 1 to 9999; times outside sort as the nearest of these), 5 digits of topic
partition and 15 digits of offset.  A position outside those bounds stops the
job rather than ordering wrongly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "decimal(38,0)"
_TS_SHIFT = 10**17
_TS_LIMIT = 37 * 10**16
_PARTITION_LIMIT = 10**5
_OFFSET_LIMIT = 10**15


def _dec(value: int) -> Column:
    from decimal import Decimal

    return F.lit(Decimal(value)).cast(KEY_TYPE)


def _checked(c: Column, limit: int, what: str) -> Column:
    return F.when(
        c.isNull() | c.between(0, limit - 1), c.cast(KEY_TYPE)
    ).otherwise(F.raise_error(F.lit(f"{what} is outside the order key range")).cast(KEY_TYPE))


def _time(ts: Column) -> Column:
    micros = F.greatest(F.lit(-_TS_SHIFT), F.least(F.unix_micros(ts), F.lit(_TS_LIMIT - _TS_SHIFT - 1)))
    return F.when(ts.isNotNull(), (micros + F.lit(_TS_SHIFT)).cast(KEY_TYPE))


def arrival_key(ts: Column, partition: Column, offset: Column) -> Column:
    """Arrival order: broker time, then partition, then offset (all ascending)."""
    us = _time(ts)
    p = _checked(partition, _PARTITION_LIMIT, "partition")
    o = _checked(offset, _OFFSET_LIMIT, "offset")
    return us * _dec(_PARTITION_LIMIT * _OFFSET_LIMIT) + p * _dec(_OFFSET_LIMIT) + o


def version_key(ts: Column, offset: Column, partition: Column) -> Column:
    """Changelog version order: emit time, then offset, then partition."""
    us = _time(ts)
    o = _checked(offset, _OFFSET_LIMIT, "offset")
    p = _checked(partition, _PARTITION_LIMIT, "partition")
    return us * _dec(_OFFSET_LIMIT * _PARTITION_LIMIT) + o * _dec(_PARTITION_LIMIT) + p
