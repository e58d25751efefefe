"""Candles: ordering, boundaries and nulls; laws; roll-ups; hopping windows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from candlewright.operators.candles import (
    TICK_CANDLE_INPUT,
    candles,
    event_order_minute_candles,
    hopping_candles,
    rollup,
    sliding_candles,
    ticks_with_candle,
)
from candlewright.plans import candle_jobs
from candlewright.plans import reference_sql as ref
from candlewright.plans.changelog_jobs import recomputed_changelog_grains
from candlewright.plans.common import ticks
from candlewright.sources.topics import decode_ticks
from tests.builders import messages, tick_payload, ts
from tests.conftest import assert_matches_sql, data_dir

# seq, source, event time, mid, tradable; arrival order is seq order.
BOUNDARY_TICKS = [
    (1, "SOURCE_1", "2024-01-31 23:59:10", 10.0, True),
    (2, "SOURCE_1", "2024-01-31 23:59:59", 12.0, True),
    (3, "SOURCE_1", "2024-01-31 23:59:59", 11.0, True),
    (4, "SOURCE_1", "2024-02-01 00:00:00", 20.0, True),
    (5, "SOURCE_1", "2024-01-31 23:59:05", 9.0, False),
    (6, "SOURCE_2", "2024-01-31 23:59:20", None, True),
    (7, "SOURCE_2", "2024-01-31 23:59:30", 30.0, True),
]


@pytest.fixture(scope="module")
def boundary_ticks(spark):
    rows = [
        (tick_payload(src, "AAAUSD", mid, t, isTradable=ok), 0, seq, f"2024-02-01 00:00:{seq:02d}")
        for seq, src, t, mid, ok in BOUNDARY_TICKS
    ]
    return decode_ticks(messages(spark, rows), TICK_CANDLE_INPUT)


def _rows(df, cols=("source", "window_start_ts", "open", "high", "low", "close", "volume")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_arrival_order_minute(spark, boundary_ticks):
    assert _rows(candles(boundary_ticks, "1minute")) == [
        ("SOURCE_1", ts("2024-01-31 23:59:00"), 10.0, 12.0, 9.0, 9.0, 4),
        ("SOURCE_1", ts("2024-02-01 00:00:00"), 20.0, 20.0, 20.0, 20.0, 1),
        ("SOURCE_2", ts("2024-01-31 23:59:00"), 30.0, 30.0, 30.0, 30.0, 2),
    ]


def test_event_order_minute(spark, boundary_ticks):
    got = _rows(event_order_minute_candles(boundary_ticks), ("source", "date_time", "open", "high", "low", "close", "volume"))
    assert got == [
        ("SOURCE_1", ts("2024-01-31 23:59:00"), 9.0, 12.0, 9.0, 11.0, 4),
        ("SOURCE_1", ts("2024-02-01 00:00:00"), 20.0, 20.0, 20.0, 20.0, 1),
        ("SOURCE_2", ts("2024-01-31 23:59:00"), None, 30.0, 30.0, 30.0, 2),
    ]


def test_weeks_start_monday_and_months_are_calendar(spark, boundary_ticks):
    assert _rows(candles(boundary_ticks, "1week")) == [
        ("SOURCE_1", ts("2024-01-29 00:00:00"), 10.0, 20.0, 9.0, 9.0, 5),
        ("SOURCE_2", ts("2024-01-29 00:00:00"), 30.0, 30.0, 30.0, 30.0, 2),
    ]
    month = candles(boundary_ticks, "1month")
    assert _rows(month) == [
        ("SOURCE_1", ts("2024-01-01 00:00:00"), 10.0, 12.0, 9.0, 9.0, 4),
        ("SOURCE_1", ts("2024-02-01 00:00:00"), 20.0, 20.0, 20.0, 20.0, 1),
        ("SOURCE_2", ts("2024-01-01 00:00:00"), 30.0, 30.0, 30.0, 30.0, 2),
    ]
    ends = {r["window_start_ts"]: r["window_end_ts"] for r in month.collect()}
    assert ends[ts("2024-01-01 00:00:00")] == ts("2024-02-01 00:00:00")
    assert ends[ts("2024-02-01 00:00:00")] == ts("2024-03-01 00:00:00")


def test_all_null_prices_give_null_candle(spark):
    rows = [(tick_payload("S", "A", None, "2026-01-20 10:00:01"), 0, 1, "2026-01-20 10:00:02")]
    c = candles(decode_ticks(messages(spark, rows), TICK_CANDLE_INPUT), "1hour").first()
    assert (c["open"], c["high"], c["low"], c["close"], c["volume"]) == (None, None, None, None, 1)


@pytest.mark.parametrize(
    "job,sql",
    [
        (candle_jobs.candles_1minute, ref.CANDLES_1MINUTE_SQL),
        (candle_jobs.candles_5minute, ref.CANDLES_5MINUTE_SQL),
        (candle_jobs.candles_10minute, ref.CANDLES_10MINUTE_SQL),
        (candle_jobs.candles_15minute, ref.CANDLES_15MINUTE_SQL),
        (candle_jobs.candles_30minute, ref.CANDLES_30MINUTE_SQL),
        (candle_jobs.candles_1hour, ref.CANDLES_1HOUR_SQL),
        (candle_jobs.candles_3hour, ref.CANDLES_3HOUR_SQL),
        (candle_jobs.candles_4hour, ref.CANDLES_4HOUR_SQL),
        (candle_jobs.candles_1day, ref.CANDLES_1DAY_SQL),
        (candle_jobs.candles_1week, ref.CANDLES_1WEEK_SQL),
        (candle_jobs.candles_1month, ref.CANDLES_1MONTH_SQL),
        (candle_jobs.candles_event_order, ref.CANDLES_EVENT_ORDER_SQL),
        (candle_jobs.ticks_with_candle, ref.TICKS_WITH_CANDLE_SQL),
        (candle_jobs.hopping_candles, ref.HOPPING_CANDLES_SQL),
    ],
)
def test_candle_jobs_match_sql(spark, job, sql):
    d = data_dir("odd")
    assert_matches_sql(job(spark, d), d, sql, job.__name__)


def test_candle_laws(spark):
    t = ticks(spark, data_dir("sf0.001"), TICK_CANDLE_INPUT)
    n = t.count()
    for g in ["1minute", "1hour", "1week", "1month"]:
        c = candles(t, g)
        assert c.agg(F.sum("volume")).first()[0] == n
        bad = c.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
                      | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")))
        assert bad.count() == 0


def test_rollups_equal_direct_candles(spark):
    t = ticks(spark, data_dir("odd"), TICK_CANDLE_INPUT)
    minute = candles(t, "1minute", keep_keys=True)
    hour = rollup(minute, "1hour")
    for g, src in [("1hour", minute), ("1day", hour), ("1week", rollup(hour, "1day")), ("1month", rollup(hour, "1day"))]:
        rolled = rollup(src, g).drop("open_key", "close_key")
        direct = candles(t, g)
        assert rolled.exceptAll(direct).count() == 0 and direct.exceptAll(rolled).count() == 0, g


def test_sliding_candles_equal_copied_ticks(spark):
    t = ticks(spark, data_dir("odd"), TICK_CANDLE_INPUT)
    minutes = candles(t, "1minute", keep_keys=True)
    for size in (1, 2, 10, 60):
        fast, plain = sliding_candles(minutes, size), hopping_candles(t, size, 1)
        assert fast.exceptAll(plain).count() == 0 and plain.exceptAll(fast).count() == 0, size
    assert sliding_candles(minutes.limit(0), 60).count() == 0


def test_all_hopping_sizes(spark):
    d = data_dir("sf0.001")
    got = candle_jobs.hopping_candles_all_sizes(spark, d).persist()
    n = ticks(spark, d, TICK_CANDLE_INPUT).count()
    volumes = {r["size"]: r["v"] for r in got.groupBy("size").agg(F.sum("volume").alias("v")).collect()}
    assert volumes == {"1minute": n, "10minute": 10 * n, "1hour": 60 * n, "1day": 1440 * n}
    on_the_day = got.where("size = '1day' and window_start_ts = date_trunc('day', window_start_ts)").drop("size")
    day = candle_jobs.candles_1day(spark, d)
    assert on_the_day.exceptAll(day).count() == 0 and day.exceptAll(on_the_day).count() == 0
    got.unpersist()


def test_hopping_law(spark):
    t = ticks(spark, data_dir("sf0.001"), TICK_CANDLE_INPUT)
    assert hopping_candles(t, 10, 1).agg(F.sum("volume")).first()[0] == 10 * t.count()


def test_ticks_with_candle_carry_their_minute_candle(spark):
    t = ticks(spark, data_dir("sf0.001"), TICK_CANDLE_INPUT)
    per_tick = ticks_with_candle(t)
    assert per_tick.count() == t.count()
    collapsed = per_tick.select("source", "symbol", F.col("window_start_ts").alias("date_time"), "open", "high", "low",
                                "close", "volume", "_kafka_timestamp").distinct()
    direct = event_order_minute_candles(t)
    assert collapsed.exceptAll(direct).count() == 0 and direct.exceptAll(collapsed).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = candle_jobs.candles_1hour(spark, d).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = candle_jobs.candles_1hour(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_all_grains_backfill_matches_sql(spark):
    d = data_dir("sf0.001")
    assert_matches_sql(candle_jobs.candles_all_grains(spark, d), d, ref.CANDLES_ALL_GRAINS_SQL, "all_grains")


def test_recomputed_grains_share_their_shuffles_and_keep_candles_without_a_price(spark, tmp_path):
    # Ticks are made up for the test; series B never has a price, and one message comes twice.
    rows = [
        (tick_payload("S", "A", 1.0, "2026-01-20 10:00:10"), 0, 1, "2026-01-20 10:00:11"),
        (tick_payload("S", "A", 3.0, "2026-01-20 10:01:10"), 0, 2, "2026-01-20 10:01:11"),
        (tick_payload("S", "B", None, "2026-01-20 10:00:10"), 0, 3, "2026-01-20 10:00:12"),
        (tick_payload("S", "B", None, "2026-01-20 11:00:10"), 0, 4, "2026-01-20 11:00:12"),
    ]
    messages(spark, rows + rows[:1]).write.parquet(str(tmp_path / "tick_messages.parquet"))
    df = recomputed_changelog_grains(spark, str(tmp_path))
    got = sorted((r["grain"], r["symbol"], r["open"] or 0, r["close"] or 0, r["volume"]) for r in df.collect())
    assert got == [
        ("10minute", "A", 1.0, 3.0, 2), ("10minute", "B", 0, 0, 1), ("10minute", "B", 0, 0, 1),
        ("1day", "A", 1.0, 3.0, 2), ("1day", "B", 0, 0, 2),
        ("1hour", "A", 1.0, 3.0, 2), ("1hour", "B", 0, 0, 1), ("1hour", "B", 0, 0, 1),
        ("1minute", "A", 1.0, 1.0, 1), ("1minute", "A", 3.0, 3.0, 1), ("1minute", "B", 0, 0, 1), ("1minute", "B", 0, 0, 1),
    ]
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"[-+ ] Exchange hashpartitioning", plan)) == 5  # for repeated messages, and for each grain
