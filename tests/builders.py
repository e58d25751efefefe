"""Small hand-built inputs for golden tests."""

from __future__ import annotations

import datetime as dt
import json

from candlewright.schemas import MESSAGE_SCHEMA


def ts(text: str) -> dt.datetime:
    """A UTC wall-clock time from ``YYYY-MM-DD HH:MM:SS[.fff]`` text."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def wire(t: str) -> str:
    """Wire-format time text for a ``YYYY-MM-DD HH:MM:SS`` time."""
    return ts(t).strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts(t).microsecond // 1000:03d}"


def tick_payload(source, symbol, mid, date_time, **extra) -> bytes:
    """A tick message payload (values are made up for the test)."""
    body = {"source": source, "symbol": symbol, "ask": None if mid is None else mid + 0.5,
            "bid": None if mid is None else mid - 0.5, "mid": mid, "askMarkup": 0, "bidMarkup": 0,
            "isTradable": True, "dateTime": wire(date_time) if date_time else None,
            "receiveDateTime": wire(date_time) if date_time else None}
    body.update(extra)
    return json.dumps(body).encode()


def messages(spark, rows):
    """Topic rows: (value bytes or None, partition, offset, arrival time text[, topic[, key]])."""
    out = []
    for r in rows:
        value, partition, offset, arrival = r[:4]
        topic = r[4] if len(r) > 4 else "ticks"
        key = r[5] if len(r) > 5 else None
        out.append((key, value, topic, partition, offset, ts(arrival), 0))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def candle_payload(source, symbol, start, end, o, h, l, c, v) -> bytes:
    """A candle changelog payload (values are made up for the test)."""
    return json.dumps({"SRC": source, "SMB": symbol, "WINDOW_START_TS": wire(start), "WINDOW_END_TS": wire(end),
                       "OPEN": o, "HIGH": h, "LOW": l, "CLOSE": c, "VOLUME": v}).encode()
