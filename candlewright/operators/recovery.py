"""Rejected tick messages whose faults can be put right without guessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewright.schemas import DECODED_TICK_COLUMNS
from candlewright.sources.topics import TICK_TOPIC, parse_ticks, quarantine_ticks

_INTEGER = r"-?(?:0|[1-9][0-9]*)"
_TIME_FIELD = r'("(?:dateTime|receiveDateTime)"\s*:\s*"[0-9]{4}-[0-9]{2}-[0-9]{2})'
_CLOCK = r"([0-9]{2}:[0-9]{2}:[0-9]{2})"
REPAIRS = [
    (rf'("(?:ask|bid|mid|askMarkup|bidMarkup)"\s*:\s*)"({_INTEGER}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"', "$1$2"),
    (rf'("number"\s*:\s*)"({_INTEGER})"', "$1$2"),
    (rf"{_TIME_FIELD} {_CLOCK}", "$1T$2"),
    (rf'{_TIME_FIELD}T{_CLOCK}"', '$1T$2.000"'),
]
"""Harmless faults and their repair: quoted numbers, a space for the T of a time, a time without fraction.

Quotes within JSON text are escaped, so a quoted name before a colon is always a field.
"""


def repair_payload(text: Column) -> Column:
    """A tick payload with all its harmless faults put right; anything else stays as it is."""
    for fault, repaired in REPAIRS:
        text = F.regexp_replace(text, fault, repaired)
    return text


def repair_rejected(messages: DataFrame) -> DataFrame:
    """Every rejected tick message after repair, one row each.

    The decoded tick columns, the repaired payload (``value``), the payload as
    received (``raw``), the reason it was rejected for (``reason``) and whether
    it is valid now (``recovered``).  The decoder itself decides that, so a
    missing event time, source or symbol is never made up.
    """
    rejected = quarantine_ticks(messages).select(
        F.lit(TICK_TOPIC).alias("topic"),
        F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"),
        F.col("_timestamp").alias("timestamp"),
        repair_payload(F.col("raw")).cast("binary").alias("value"),
        F.struct("raw", "reason").alias("received"),
    )
    parsed = parse_ticks(rejected, keep=("received",))
    return parsed.select(*DECODED_TICK_COLUMNS, "value", "received.raw", "received.reason", F.col("reason").isNull().alias("recovered"))
