"""Changelog compaction, cutoffs and merges."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from candlewright.operators.changelog import latest_versions, rank_versions
from candlewright.operators.merge import low_water_marks
from candlewright.plans import changelog_jobs as cj
from candlewright.plans import reference_sql as ref
from candlewright.schemas import CANDLE_COLUMNS, STORED_CANDLE_SCHEMA
from candlewright.session import run_dir
from candlewright.sources import tables
from candlewright.sources.topics import decode_candles
from tests.builders import candle_payload, messages, ts
from tests.conftest import assert_matches_sql, assert_same_rows, data_dir, spark_rows


def _stored(spark, rows):
    """(symbol, start, close, volume) one-minute candles of source S on 2026-01-20."""
    out = []
    for sym, start, close, vol in rows:
        s = ts(f"2026-01-20 {start}:00")
        out.append((s, s.replace(minute=s.minute + 1), "S", sym, close, close, close, close, vol, "1minute"))
    return spark.createDataFrame(out, STORED_CANDLE_SCHEMA)


def _changelog(spark, rows):
    """(offset, arrival, symbol, start, close, volume) versions on bars_1minute."""
    msgs = []
    for off, arrival, sym, start, close, vol in rows:
        s = f"2026-01-20 {start}:00"
        e = ts(s).replace(minute=ts(s).minute + 1).strftime("%Y-%m-%d %H:%M:%S")
        key = f'{{"SOURCE":"S","SYMBOL":"{sym}"}}'.encode()
        msgs.append((candle_payload("S", sym, s, e, close, close, close, close, vol), 0, off,
                     f"2026-01-20 {arrival}", "bars_1minute", key))
    return decode_candles(messages(spark, msgs))


TARGET = [("A", "10:04", 5.0, 2), ("A", "10:05", 6.0, 1), ("B", "10:03", 50.0, 1)]
VERSIONS = [
    (1, "10:05:30", "A", "10:05", 7.0, 2),
    (2, "10:05:30", "A", "10:05", 8.0, 3),
    (3, "10:06:01", "A", "10:06", 9.0, 1),
    (4, "10:02:10", "B", "10:02", 49.0, 1),
    (5, "10:01:10", "C", "10:01", 70.0, 1),
]


def _merge(spark, root, stored_rows, log):
    if stored_rows is not None:
        tables.write_candle_table(_stored(spark, stored_rows), tables.candle_table_path(root, "1minute"))
    cj.merge_grain(spark, root, "1minute", log, os.path.join(root, "_staging", str(len(os.listdir(root)))))
    df = tables.read_candle_table(spark, tables.candle_table_path(root, "1minute"))
    return sorted((r["symbol"], r["window_start_ts"].strftime("%H:%M"), r["close"], r["volume"]) for r in df.collect())


def test_scheduled_merge_golden(spark):
    root = run_dir(spark, "merge-golden")
    os.makedirs(root)
    log = _changelog(spark, VERSIONS)
    after = _merge(spark, root, TARGET, log)
    want = [("A", "10:04", 5.0, 2), ("A", "10:05", 8.0, 3), ("A", "10:06", 9.0, 1),
            ("B", "10:02", 49.0, 1), ("B", "10:03", 50.0, 1)]
    assert after == want
    assert _merge(spark, root, None, log) == want  # a second run changes nothing


def test_merge_reruns_after_a_crash_in_mid_swap(spark, monkeypatch):
    root = run_dir(spark, "merge-crash")
    os.makedirs(root)
    log = _changelog(spark, VERSIONS)
    write = tables.write_partitioned

    def crash(df, path, partitions, mode):
        if mode == "overwrite_touched":  # the old day is gone and the new one not yet in place
            for day in glob.glob(path + "/window_date=*"):
                shutil.rmtree(day)
            raise OSError("executor lost")
        write(df, path, partitions, mode)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(tables, "write_partitioned", crash)
        _merge(spark, root, TARGET, log)
    again = _merge(spark, root, None, log)
    assert again == [("A", "10:04", 5.0, 2), ("A", "10:05", 8.0, 3), ("A", "10:06", 9.0, 1), ("B", "10:02", 49.0, 1), ("B", "10:03", 50.0, 1)]


def test_first_load_that_stops_half_way_is_finished_by_the_next_run(spark, monkeypatch):
    root = run_dir(spark, "first-load-crash")
    os.makedirs(root)
    versions = [("A", "10:05", 8.0, 3), ("A", "10:06", 9.0, 1)]
    log = _changelog(spark, VERSIONS)
    early = log.withColumn("window_start_ts", F.col("window_start_ts") - F.expr("INTERVAL 3 DAYS"))
    log = log.unionByName(early.withColumn("_offset", F.col("_offset") + 1000))
    write = tables.write_partitioned

    def crash(df, path, partitions, mode):
        last = df.agg(F.max("window_date")).first()[0]
        write(df.where(F.col("window_date") == last), path, partitions, mode)  # only the later day gets in place
        raise OSError("executor lost")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(tables, "write_partitioned", crash)
        _merge(spark, root, None, log)
    again = _merge(spark, root, None, log)
    assert len(again) == 8 and all(again.count(v) == 2 for v in versions)


def test_scheduled_merge_without_a_changelog_leaves_the_stored_tables(spark, tmp_path):
    source = data_dir("sf0.001")
    stored = spark.read.parquet(f"{source}/stored_candles.parquet")
    stored.write.parquet(str(tmp_path / "stored_candles.parquet"))
    spark.read.parquet(f"{source}/candle_messages.parquet").limit(0).write.parquet(str(tmp_path / "candle_messages.parquet"))
    got = cj.scheduled_candle_merge(spark, str(tmp_path))
    assert_same_rows(spark_rows(got), spark_rows(stored.select(*got.columns)), "stored")


def test_merge_into_missing_table_loads_everything(spark):
    root = run_dir(spark, "merge-empty")
    os.makedirs(root)
    after = _merge(spark, root, None, _changelog(spark, VERSIONS))
    assert after == [("A", "10:05", 8.0, 3), ("A", "10:06", 9.0, 1), ("B", "10:02", 49.0, 1), ("C", "10:01", 70.0, 1)]


def test_cutoff_from_stalled_series(spark):
    marks = {r["grain"]: r for r in low_water_marks(spark, _stored(spark, TARGET)).collect()}
    assert marks["1minute"]["low_water_mark"] == ts("2026-01-20 10:03:00")
    assert marks["1minute"]["cutoff"] == ts("2026-01-20 10:02:00")
    assert marks["1hour"]["low_water_mark"] == ts("1971-01-01 00:00:00")
    assert marks["1hour"]["cutoff"] == ts("1970-12-31 23:00:00")


def test_newest_version_wins_ties_by_offset_and_resent_versions(spark):
    rows = [(1, "10:05:30", "A", "10:05", 7.0, 2), (2, "10:05:30", "A", "10:05", 8.0, 3),
            (3, "10:09:00", "A", "10:05", 6.0, 1)]  # an old version re-sent later wins
    log = _changelog(spark, rows)
    latest = latest_versions(log).first()
    assert (latest["close"], latest["volume"]) == (6.0, 1)
    ranks = {r["_offset"]: r["version_rank"] for r in rank_versions(log).collect()}
    assert ranks == {3: 1, 2: 2, 1: 3}


@pytest.mark.parametrize(
    "job,sql",
    [
        (cj.latest_candles, ref.LATEST_CANDLES_SQL),
        (cj.rank_versions_job, ref.RANK_VERSIONS_SQL),
        (cj.candle_direction, ref.CANDLE_DIRECTION_SQL),
        (cj.stored_series, ref.STORED_SERIES_SQL),
        (cj.live_series, ref.LIVE_SERIES_SQL),
        (cj.filled_series, ref.FILLED_SERIES_SQL),
        (cj.low_water_mark, ref.LOW_WATER_MARK_SQL),
        (cj.changelog_lookback, ref.CHANGELOG_LOOKBACK_SQL),
        (cj.candle_changelog_merge, ref.CANDLE_CHANGELOG_MERGE_SQL),
        (cj.candle_table_full_refresh, ref.CANDLE_TABLE_FULL_REFRESH_SQL),
        (cj.changelog_version_stats, ref.CHANGELOG_VERSION_STATS_SQL),
        (cj.candle_invariant_audit, ref.CANDLE_INVARIANT_AUDIT_SQL),
        (cj.stored_vs_live_diff, ref.STORED_VS_LIVE_DIFF_SQL),
        (cj.stored_vs_ticks_diff, ref.STORED_VS_TICKS_DIFF_SQL),
    ],
)
def test_changelog_jobs_match_sql(spark, job, sql):
    d = data_dir("odd")
    assert_matches_sql(job(spark, d), d, sql, job.__name__)


def test_series_are_sorted_by_time(spark):
    d = data_dir("sf0.01")
    times = [r["time"] for r in cj.live_series(spark, d).collect()]
    assert times == sorted(times)


def test_invariant_audit_names_rules_in_order(spark):
    rows = [
        (ts("2026-01-20 10:00:30"), ts("2026-01-20 10:02:00"), "S", "A", 5.0, 4.0, 6.0, 7.0, 0, "1minute"),
        (ts("2026-01-20 10:00:00"), ts("2026-01-20 10:01:00"), "S", "B", None, 4.0, 3.0, 3.5, 2, "1minute"),
        (ts("2026-01-20 10:00:00"), ts("2026-01-20 10:01:00"), "S", "C", 3.5, 4.0, 3.0, 3.5, 2, "1minute"),
    ]
    from candlewright.operators.series import invariant_violations

    got = {r["symbol"]: r["violations"] for r in invariant_violations(spark.createDataFrame(rows, STORED_CANDLE_SCHEMA),
                                                                          ("1minute",)).collect()}
    assert got == {"A": "low_above_high,open_outside,close_outside,no_volume,bad_end,misaligned", "B": "null_price"}


def test_preview_is_first_rows_in_key_order(spark):
    d = data_dir("sf0.01")
    from candlewright.plans import decode_jobs

    assert_matches_sql(decode_jobs.preview_table(spark, d), d, ref.PREVIEW_TABLE_SQL, "preview_table")
    assert decode_jobs.preview_table(spark, d).count() <= 10


def test_candle_tables_are_readable_by_another_engine(spark):
    import duckdb

    root = run_dir(spark, "candles-duck")
    stored = spark.read.parquet(os.path.join(data_dir("sf0.001"), "stored_candles.parquet"))
    path = tables.candle_table_path(root, "1hour")
    tables.write_candle_table(stored.where(F.col("grain") == "1hour"), path)
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}/*/*.parquet', hive_partitioning = true)").fetchall()[0][0]
    assert n == stored.where(F.col("grain") == "1hour").count()
    assert set(tables.read_candle_table(spark, path).columns) == set(CANDLE_COLUMNS)
