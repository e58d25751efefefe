"""Replaying the five-minute merge schedule, against a run-by-run simulation."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewright.plans import changelog_jobs as cj
from candlewright.plans.common import candle_messages, changelog
from tests.conftest import assert_same_rows, data_dir, spark_rows

STEP = {"1minute": dt.timedelta(minutes=1), "10minute": dt.timedelta(minutes=10),
        "1hour": dt.timedelta(hours=1), "1day": dt.timedelta(days=1)}
VALUES = ["window_end_ts", "open", "high", "low", "close", "volume"]


def simulate(stored_rows, versions, msg_times):
    """Every merge run, one after another, in plain Python."""
    lo, hi = min(msg_times), max(msg_times)
    five = dt.timedelta(minutes=5)
    epoch = dt.datetime(1970, 1, 1)
    first = epoch + five * -(-(lo - epoch) // five)
    runs = []
    t = first
    while True:
        runs.append(t)
        if t >= hi:
            break
        t += five
    out = []
    for g in STEP:
        table = {(r["source"], r["symbol"], r["window_start_ts"]): r for r in stored_rows if r["grain"] == g}
        vs = sorted((v for v in versions if v["grain"] == g), key=lambda v: v["_timestamp"])
        for t in runs:
            visible = [v for v in vs if v["_timestamp"] <= t]
            if table:
                newest = {}
                for (s, y, w) in table:
                    newest[(s, y)] = max(newest.get((s, y), w), w)
                cutoff = min(newest.values()) - STEP[g]
                visible = [v for v in visible if v["window_start_ts"] >= cutoff]
            best = {}
            for v in visible:
                k = (v["source"], v["symbol"], v["window_start_ts"])
                rank = (v["_timestamp"], v["_offset"], v["_partition"])
                if k not in best or rank > best[k][0]:
                    best[k] = (rank, v)
            for k, (_, v) in best.items():
                table[k] = {**{c: v[c] for c in VALUES}, "source": k[0], "symbol": k[1], "window_start_ts": k[2],
                            "grain": g}
        for r in table.values():
            out.append((r["window_start_ts"], r["window_end_ts"], r["source"], r["symbol"], r["open"], r["high"],
                        r["low"], r["close"], r["volume"], g))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schedule_replay_equals_simulation(spark, folder):
    d = data_dir(folder)
    stored_rows = [r.asDict() for r in cj.stored(spark, d).collect()]
    versions = [r.asDict() for r in changelog(spark, d).collect()]
    times = [r[0] for r in candle_messages(spark, d).select("timestamp").collect()]
    want = simulate(stored_rows, versions, times)
    got = spark_rows(cj.scheduled_candle_merge(spark, d))
    assert_same_rows(got, want, f"schedule {folder}")
