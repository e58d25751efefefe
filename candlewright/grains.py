"""The candle grains: one registry instead of a copy of every statement per grain."""

from __future__ import annotations

from dataclasses import dataclass

MICROS_PER_MINUTE = 60_000_000


@dataclass(frozen=True)
class Grain:
    """A candle width.

    ``kind`` is ``fixed`` for windows that are whole multiples of ``minutes``
    since 1970-01-01 00:00 UTC, ``week`` for Monday-aligned weeks and
    ``month`` for calendar months.
    """

    name: str
    kind: str
    minutes: int

    @property
    def micros(self) -> int:
        return self.minutes * MICROS_PER_MINUTE

    @property
    def duration(self) -> str:
        """Spark interval text, as ``window()`` and ``withWatermark`` take it."""
        return f"{self.minutes} minutes"


# The eleven candle widths: four run continuously, seven more are optional.
GRAINS: dict[str, Grain] = {
    g.name: g
    for g in [
        Grain("1minute", "fixed", 1),
        Grain("5minute", "fixed", 5),
        Grain("10minute", "fixed", 10),
        Grain("15minute", "fixed", 15),
        Grain("30minute", "fixed", 30),
        Grain("1hour", "fixed", 60),
        Grain("3hour", "fixed", 180),
        Grain("4hour", "fixed", 240),
        Grain("1day", "fixed", 1440),
        Grain("1week", "week", 10080),
        Grain("1month", "month", 0),
    ]
}

# Grains that have a changelog topic (``bars_<grain>``) and a stored table.
CHANGELOG_GRAINS: tuple[str, ...] = ("1minute", "10minute", "1hour", "1day")

# Each coarser grain rolled up from a finer grain that tiles it exactly.
ROLLUP_SOURCE: dict[str, str] = {
    "5minute": "1minute",
    "10minute": "5minute",
    "15minute": "5minute",
    "30minute": "15minute",
    "1hour": "30minute",
    "3hour": "1hour",
    "4hour": "1hour",
    "1day": "1hour",
    "1week": "1day",
    "1month": "1day",
}


def grain(name: str) -> Grain:
    try:
        return GRAINS[name]
    except KeyError:
        raise ValueError(f"unknown grain {name!r}; expected one of {sorted(GRAINS)}") from None
