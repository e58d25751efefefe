"""Tick and candle decoding: payload edge cases, reject reasons and the reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from candlewright.functions.ordering import arrival_key
from candlewright.plans import decode_jobs
from candlewright.plans import reference_sql as ref
from candlewright.sources.topics import decode_candles, decode_ticks, quarantine_ticks
from tests.builders import candle_payload, messages, tick_payload
from tests.conftest import assert_matches_sql, data_dir

T0 = "2026-01-20 10:00:00"


def _decoded(spark, rows):
    out = decode_ticks(messages(spark, rows)).orderBy("_partition", "_offset").collect()
    return {(r["_partition"], r["_offset"]): r for r in out}


def _reasons(spark, rows):
    return {(r["_partition"], r["_offset"]): r["reason"] for r in quarantine_ticks(messages(spark, rows)).collect()}


def test_payload_edge_cases(spark):
    # Payloads are made up for the test.
    no_number = tick_payload("S", "AAAUSD", 1.5, T0)
    int_markup = tick_payload("S", "AAAUSD", 1.5, T0, askMarkup=0, number=1768903200000123)
    extra = tick_payload("S", "AAAUSD", 1.5, T0, feedSeq=12, note="x" * 5000)
    upper_mid = json.dumps({"source": "S", "symbol": "AAAUSD", "MID": 2.5, "dateTime": "2026-01-20T10:00:00.000"})
    quoted_mid = json.dumps({"source": "S", "symbol": "AAAUSD", "mid": "1.5", "dateTime": "2026-01-20T10:00:00.000"})
    float_number = tick_payload("S", "AAAUSD", 1.5, T0, number=1.5)
    text_flag = tick_payload("S", "AAAUSD", 1.5, T0, isTradable="true")
    truncated = tick_payload("S", "AAAUSD", 1.5, T0)[:40]
    spaced_date = tick_payload("S", "AAAUSD", 1.5, T0, dateTime="2026-01-20 10:00:00")
    no_fraction = tick_payload("S", "AAAUSD", 1.5, T0, dateTime="2026-01-20T10:00:00")
    no_date = json.dumps({"source": "S", "symbol": "AAAUSD", "mid": 1.5})
    null_source = tick_payload(None, "AAAUSD", 1.5, T0)
    no_symbol = json.dumps({"source": "S", "mid": 1.5, "dateTime": "2026-01-20T10:00:00.000"})
    not_object = b"[1, 2, 3]"
    bad_receive = tick_payload("S", "AAAUSD", 1.5, T0, receiveDateTime="soon")
    spaced_text = tick_payload("S ", "aaausd", 1.5, T0)
    rows = [
        (no_number, 0, 1, T0),
        (int_markup, 0, 2, T0),
        (extra, 0, 3, T0),
        (upper_mid.encode(), 0, 4, T0),
        (quoted_mid.encode(), 0, 5, T0),
        (float_number, 0, 6, T0),
        (text_flag, 0, 7, T0),
        (truncated, 0, 8, T0),
        (None, 0, 9, T0),
        (spaced_date, 0, 10, T0),
        (no_fraction, 0, 11, T0),
        (no_date.encode(), 0, 12, T0),
        (null_source, 0, 13, T0),
        (no_symbol.encode(), 0, 14, T0),
        (not_object, 0, 15, T0),
        (bad_receive, 0, 16, T0),
        (spaced_text, 0, 17, T0),
        (spaced_text, 0, 17, T0),
    ]
    ok = _decoded(spark, rows)
    assert set(ok) == {(0, 1), (0, 2), (0, 3), (0, 4), (0, 16), (0, 17)}
    assert ok[(0, 1)]["number"] is None
    assert ok[(0, 2)]["ask_markup"] == 0.0 and ok[(0, 2)]["number"] == 1768903200000123
    assert ok[(0, 3)]["mid"] == 1.5
    assert ok[(0, 4)]["mid"] is None
    assert ok[(0, 16)]["receive_date_time"] is None and ok[(0, 16)]["date_time"] is not None
    assert (ok[(0, 17)]["source"], ok[(0, 17)]["symbol"]) == ("S ", "aaausd")
    assert _reasons(spark, rows) == {
        (0, 5): "malformed",
        (0, 6): "malformed",
        (0, 7): "malformed",
        (0, 8): "malformed",
        (0, 9): "null_value",
        (0, 10): "no_event_time",
        (0, 11): "no_event_time",
        (0, 12): "no_event_time",
        (0, 13): "no_series",
        (0, 14): "no_series",
        (0, 15): "malformed",
    }


def test_other_topics_are_not_ticks(spark):
    rows = [(tick_payload("S", "A", 1.0, T0), 0, 1, T0, "bars_1minute")]
    assert decode_ticks(messages(spark, rows)).count() == 0


def test_candle_decoding(spark):
    # Payloads are made up for the test.
    good = candle_payload("S", "A", "2026-01-20 10:00:00", "2026-01-20 10:01:00", 1.0, 2.0, 0.5, 1.5, 3)
    null_open = candle_payload("S", "A", "2026-01-20 10:01:00", "2026-01-20 10:02:00", None, 2.0, 0.5, 1.5, 3)
    quoted = json.dumps({"SRC": "S", "SMB": "A", "WINDOW_START_TS": "2026-01-20T10:00:00.000",
                         "WINDOW_END_TS": "2026-01-20T10:01:00.000", "OPEN": "1.0"}).encode()
    key = b'{"SOURCE":"S","SYMBOL":"A"}'
    rows = [
        (good, 1, 10, T0, "bars_1minute", key),
        (good, 1, 10, T0, "bars_1minute", key),
        (null_open, 1, 11, T0, "bars_10minute", key),
        (None, 1, 12, T0, "bars_1minute", key),
        (good[:30], 1, 13, T0, "bars_1minute", key),
        (quoted, 1, 14, T0, "bars_1minute", key),
        (good, 1, 15, T0, "ticks", None),
    ]
    out = {(r["grain"], r["_offset"]): r for r in decode_candles(messages(spark, rows)).collect()}
    assert set(out) == {("1minute", 10), ("10minute", 11)}
    assert out[("1minute", 10)]["kafka_key"] == key.decode()
    assert out[("10minute", 11)]["open"] is None and out[("10minute", 11)]["volume"] == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tick_decode_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(decode_jobs.tick_decode(spark, d), d, ref.TICK_DECODE_ROWS_SQL, "tick_decode")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_candle_decode_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(decode_jobs.candle_decode(spark, d), d, ref.CANDLE_DECODE_ROWS_SQL, "candle_decode")


def test_decoded_and_quarantined_cover_every_message_once(spark):
    from candlewright.plans.common import tick_messages

    msgs = tick_messages(spark, data_dir("odd"))
    distinct = msgs.where("topic = 'ticks'").select("partition", "offset").distinct().count()
    good = decode_ticks(msgs, ["_partition", "_offset"])
    bad = quarantine_ticks(msgs).select("_partition", "_offset")
    assert good.count() + bad.count() == distinct
    assert good.join(bad, ["_partition", "_offset"]).count() == 0


@pytest.mark.parametrize(
    "payload",
    [
        b'{"source": 5, "symbol": "A", "mid": 1.0, "dateTime": "2026-01-20T10:00:00.000"}',
        b'{"source": "S", "symbol": true, "mid": 1.0, "dateTime": "2026-01-20T10:00:00.000"}',
        b'{"source": "S", "symbol": "A", "mid": "NaN", "dateTime": "2026-01-20T10:00:00.000"}',
        b"{'source': 'S', 'symbol': 'A', 'mid': 1.0, 'dateTime': '2026-01-20T10:00:00.000'}",
        b'{"source": "S", "symbol": "A", "mid": 1.0, "dateTime": "2026-01-20T10:00:00.000"} tail',
        b'{"source": "S", "symbol": "A", "mid": 1.0, "dateTime": "2026-01-20T10:00:00.000"}, {"a": 1}',
        b'{"source": "S\xff", "symbol": "A", "mid": 1.0, "dateTime": "2026-01-20T10:00:00.000"}',
    ],
)
def test_payloads_that_are_not_one_typed_object_are_malformed(spark, payload):
    # Deliberately wrong payloads, made up for the test; the last row is right.
    good = tick_payload("S", "A", 1.0, "2026-01-20 10:00:00")
    rows = messages(spark, [(payload, 0, 1, "2026-01-20 10:00:01"), (good, 0, 2, "2026-01-20 10:00:02")])
    assert [r["_offset"] for r in decode_ticks(rows).collect()] == [2]
    assert [(r["_offset"], r["reason"]) for r in quarantine_ticks(rows).collect()] == [(1, "malformed")]


def test_candle_payload_with_a_number_for_text_is_rejected(spark):
    good = candle_payload("S", "A", "2026-01-20 10:00:00", "2026-01-20 10:01:00", 1.0, 1.0, 1.0, 1.0, 1)
    rows = messages(spark, [(good, 0, 1, "2026-01-20 10:00:01", "bars_1minute"),
                            (good.replace(b'"SMB": "A"', b'"SMB": 7'), 0, 2, "2026-01-20 10:00:02", "bars_1minute")])
    assert [r["_offset"] for r in decode_candles(rows).collect()] == [1]


def test_times_far_from_today_keep_their_order(spark):
    times = ["0001-01-01 00:00:00", "1969-12-31 23:59:59.999", "1970-01-01 00:00:00", "2026-01-01 00:00:00", "9999-12-31 00:00:00"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "t string, i long")
    key = arrival_key(F.col("t").cast("timestamp"), F.lit(99_999), F.lit(10**15 - 1))
    assert [r["i"] for r in df.select("i", key.alias("k")).where("k is not null").orderBy("k").collect()] == list(range(5))
