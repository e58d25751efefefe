"""Indicators and consolidated quotes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from candlewright.operators.indicators import indicators
from candlewright.operators.market import consolidated_quotes
from candlewright.plans import candle_jobs
from tests.conftest import data_dir

MINUTE = 60_000_000


def plain_indicators(rows: pd.DataFrame) -> pd.DataFrame:
    """The same by pandas, series by series."""
    out = []
    for _, part in rows.dropna(subset=["close"]).sort_values("window_start_ts").groupby(["source", "symbol"]):
        last = part["close"].rolling(20)
        sma, band = last.mean(), 2 * last.std(ddof=0)
        ema = part["close"].ewm(alpha=2 / 21, adjust=False).mean()
        out.append(part.assign(sma=sma, band_low=sma - band, band_high=sma + band, ema=ema))
    return pd.concat(out).sort_values(["source", "symbol", "window_start_ts"], ignore_index=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, columns: dict[str, str]) -> None:
    got = got.sort_values(["source", "symbol", "window_start_ts"], ignore_index=True)
    assert len(got) == len(want)
    for a, b in columns.items():
        np.testing.assert_allclose(got[a].to_numpy(float), want[b].to_numpy(float), rtol=1e-9, atol=1e-9, err_msg=a)


@pytest.mark.parametrize("block", [2048, 450])
def test_indicators_equal_a_walk_through_each_series(spark, block):
    rng = np.random.default_rng(1)
    start = dt.datetime(2026, 1, 20)
    rows = []
    for symbol, n, gap in (("LONG", 3000, 3), ("SHORT", 19, 1), ("ONE", 1, 1), ("SPARSE", 1200, 900)):
        minutes = np.cumsum(rng.integers(1, gap + 1, n))
        closes = 100 + np.cumsum(rng.normal(size=n))
        rows += [("S", symbol, start + dt.timedelta(minutes=int(m)), None if i % 97 == 5 else float(c)) for i, (m, c) in enumerate(zip(minutes, closes))]
    candles = spark.createDataFrame(rows, "source string, symbol string, window_start_ts timestamp, close double")
    same = {c: c for c in ("close", "sma", "band_low", "band_high", "ema")}
    assert_same(indicators(candles, MINUTE, block=block).toPandas(), plain_indicators(candles.toPandas()), same)
    assert indicators(candles.limit(0), MINUTE).count() == 0


def test_indicator_job(spark):
    d = data_dir("odd")
    got = candle_jobs.candle_indicators(spark, d).toPandas()
    for grain in ("1minute", "10minute", "1hour", "1day"):
        want = plain_indicators(candle_jobs.grain_candles(spark, d, grain).toPandas())
        same = {"close": "close", "sma_20": "sma", "band_low": "band_low", "band_high": "band_high", "ema_20": "ema"}
        assert_same(got[got["grain"] == grain], want, same)


def test_consolidated_quotes_do_not_depend_on_how_rows_are_batched(spark):
    # Ticks are made up for the test: a busy symbol, whose slices span many batches, between quiet ones with other sources.
    rng = np.random.default_rng(2)
    start = dt.datetime(2026, 1, 20)
    rows = []
    for symbol, n, seconds in (("A", 5, 4000), ("BUSY", 600, 700), ("C", 40, 3000), ("D", 1, 1)):
        for second in rng.integers(0, seconds, n).tolist():
            source, price = f"{symbol[0]}{rng.integers(4)}", None if rng.random() < 0.1 else float(rng.integers(100, 104))
            tradable = [True, True, True, False, None][rng.integers(5)]
            rows.append((source, symbol, price, price, tradable, start + dt.timedelta(seconds=second), start, 0, len(rows)))
    ticks = spark.createDataFrame(rows, "source string, symbol string, ask double, bid double, is_tradable boolean, "
                                        "date_time timestamp, _timestamp timestamp, _partition int, _offset long")

    def plain(tick):
        """The same for one tick, by a look at all others."""
        order = lambda t: (t[5], t[8])
        newest = {t[0]: t for t in sorted(rows, key=order) if t[1] == tick[1] and order(t) <= order(tick)}
        quotes = [t for _, t in sorted(newest.items()) if t[4] and tick[5] - t[5] <= dt.timedelta(seconds=60)]
        priced = [t for t in quotes if t[2] is not None]
        bid, ask = max(priced, key=lambda t: t[3], default=None), min(priced, key=lambda t: t[2], default=None)
        best = (bid[3], bid[0], ask[2], ask[0], bid[3] > ask[2]) if priced else (None,) * 5
        return (tick[8], tick[1], len(quotes), *best)

    want = [plain(t) for t in rows]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for size in (7, 10000):
            spark.conf.set(setting, size)
            got = consolidated_quotes(ticks).drop("_partition", "date_time").orderBy("_offset").collect()
            assert [tuple(r) for r in got] == want
    finally:
        spark.conf.set(setting, before)
    assert consolidated_quotes(ticks.limit(0)).count() == 0
    plan = consolidated_quotes(ticks)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroups" not in plan  # which would start the work anew for each of many small slices
