"""Incremental loads: arrival-time marks, offset marks, minute candles and audits."""

from __future__ import annotations

import pytest

from candlewright.operators import loads
from candlewright.plans import load_jobs as lj
from candlewright.plans import reference_sql as ref
from candlewright.schemas import TICK_TABLE_SCHEMA
from candlewright.session import run_dir
from candlewright.sources import tables
from candlewright.sources.topics import decode_ticks
from tests.builders import messages, tick_payload, ts
from tests.conftest import assert_matches_sql, data_dir

T = "2026-01-20 09:59:00"
# (partition, offset, arrival) of four messages around a mark of 10:00:01 from (0, 1).
TOPIC = [(0, 1, "2026-01-20 10:00:01"), (0, 2, "2026-01-20 10:00:01"), (1, 0, "2026-01-20 10:00:00"),
         (0, 3, "2026-01-20 10:00:02")]


def _topic(spark):
    return messages(spark, [(tick_payload("S", "A", 1.0 + o, T), p, o, a) for p, o, a in TOPIC])


def test_arrival_mark_loses_ties_and_lagging_partitions(spark):
    loaded = spark.createDataFrame(
        [("S", "A", None, None, 2.0, 0.0, 0.0, True, None, ts(T), ts(T), ts("2026-01-20 10:00:01"))],
        TICK_TABLE_SCHEMA.add("_kafka_timestamp", "timestamp"),
    )
    mark = loads.mark_value(loaded)
    new = decode_ticks(loads.after_mark(_topic(spark), mark))
    assert sorted((r["_partition"], r["_offset"]) for r in new.collect()) == [(0, 3)]


def test_offset_marks_keep_everything(spark):
    archive = spark.createDataFrame([(0, 1)], "_kafka_partition int, _kafka_offset bigint")
    new = loads.after_archive_marks(decode_ticks(_topic(spark)), loads.archive_marks(archive))
    assert sorted((r["_partition"], r["_offset"]) for r in new.collect()) == [(0, 2), (0, 3), (1, 0)]


def test_archive_rerun_adds_nothing(spark):
    d = data_dir("sf0.001")
    path = run_dir(spark, "archive-rerun") + "/raw"
    tables.write_raw_tick_table(tables.with_event_date(spark.read.parquet(d + "/archived_ticks.parquet")), path, "overwrite")
    from candlewright.plans.common import tick_messages

    lj.append_to_archive(spark, tick_messages(spark, d), path)
    once = tables.read_raw_tick_table(spark, path).count()
    lj.append_to_archive(spark, tick_messages(spark, d), path)
    assert tables.read_raw_tick_table(spark, path).count() == once


def test_minute_bar_compaction_combines_partials(spark):
    rows = [
        ("S", "A", ts("2026-01-20 10:00:00"), 1.0, 3.0, 0.5, 2.0, 2, ts("2026-01-20 10:00:40")),
        ("S", "A", ts("2026-01-20 10:00:00"), 1.0, 3.0, 0.5, 2.0, 2, ts("2026-01-20 10:00:40")),
        ("S", "A", ts("2026-01-20 10:00:00"), 2.5, 4.0, None, 2.2, 1, ts("2026-01-20 10:01:10")),
        ("S", "B", ts("2026-01-20 10:00:00"), 7.0, 7.0, 7.0, 7.0, 1, ts("2026-01-20 10:00:10")),
    ]
    bars = spark.createDataFrame(rows, "source string, symbol string, date_time timestamp, open double, high double, "
                                       "low double, close double, volume bigint, _kafka_timestamp timestamp")
    got = {r["symbol"]: tuple(r)[3:] for r in loads.compact_minute_bars(bars).collect()}
    assert got["A"] == (1.0, 4.0, 0.5, 2.2, 3, ts("2026-01-20 10:01:10"))
    assert got["B"] == (7.0, 7.0, 7.0, 7.0, 1, ts("2026-01-20 10:00:10"))


@pytest.mark.parametrize(
    "job,sql",
    [
        (lj.high_water_mark, ref.HIGH_WATER_MARK_SQL),
        (lj.ticks_after_mark, ref.TICKS_AFTER_MARK_SQL),
        (lj.tick_table_append, ref.TICK_TABLE_APPEND_SQL),
        (lj.raw_tick_archive, ref.RAW_TICK_ARCHIVE_SQL),
        (lj.minute_candle_load, ref.MINUTE_CANDLE_LOAD_SQL),
        (lj.candles_from_archive, ref.CANDLES_FROM_ARCHIVE_SQL),
        (lj.tick_archive_reconcile, ref.TICK_ARCHIVE_RECONCILE_SQL),
        (lj.loaded_tick_loss_audit, ref.LOADED_TICK_LOSS_AUDIT_SQL),
        (lj.minute_bars_vs_ticks_diff, ref.MINUTE_BARS_VS_TICKS_DIFF_SQL),
        (lj.candles_all_grains_from_archive, ref.CANDLES_ALL_GRAINS_FROM_ARCHIVE_SQL),
    ],
)
def test_load_jobs_match_sql(spark, job, sql):
    d = data_dir("sf0.001")
    assert_matches_sql(job(spark, d), d, sql, job.__name__)


def test_compaction_job_one_row_per_minute(spark):
    d = data_dir("odd")
    out = lj.minute_bar_compaction(spark, d)
    assert out.count() == out.select("source", "symbol", "date_time").distinct().count()
    raw = spark.read.parquet(d + "/minute_bars.parquet").distinct()
    assert out.agg({"volume": "sum"}).first()[0] == raw.agg({"volume": "sum"}).first()[0]
