"""Jobs over the candle changelog and the stored candle tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.grains import CHANGELOG_GRAINS
from candlewright.operators import series
from candlewright.operators.candles import TICK_CANDLE_INPUT, candles, keep_order_keys, rollup
from candlewright.operators.changelog import rank_versions, latest_versions, version_stats
from candlewright.operators.history import candle_history as history
from candlewright.operators.merge import lookback, low_water_marks, newest_updates
from candlewright.plans.common import changelog, table, ticks
from candlewright.schemas import CANDLE_COLUMNS, CANDLE_KEY, DECODED_CANDLE_COLUMNS
from candlewright.session import run_dir
from candlewright.sources import tables

STORED_TABLE_COLUMNS = CANDLE_COLUMNS + ["grain"]

# Dashboard defaults: one minute series over one week.
SERIES_GRAIN = "1minute"
SERIES_SOURCE = "LP_ORION"
SERIES_SYMBOL = "QRXUSD"
SERIES_START = dt.datetime(2026, 1, 26, 0, 0, 0)
SERIES_END = dt.datetime(2026, 2, 1, 23, 59, 0)


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "stored_candles")


def latest_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every candle in the changelog, per grain."""
    return latest_versions(changelog(spark, tables_dir)).select("grain", *CANDLE_COLUMNS)


def candle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each candle has had, with the time from and until which it was the newest one known."""
    return history(changelog(spark, tables_dir))


def rank_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candle's changelog versions numbered from newest to oldest."""
    cols = ["grain", "source", "symbol", "window_start_ts", "_partition", "_offset", "_timestamp"]
    return rank_versions(changelog(spark, tables_dir, cols)).select(*cols, "version_rank")


def candle_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up/down label of every stored candle, for drawing."""
    return series.candle_direction(stored(spark, tables_dir))


def stored_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One series over a week from the stored 1-minute table, for the dashboard."""
    return series.stored_series(
        stored(spark, tables_dir), SERIES_GRAIN, SERIES_SOURCE, SERIES_SYMBOL, SERIES_START, SERIES_END
    )


def live_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same series straight from the 1-minute changelog, including unmerged updates."""
    log = changelog(spark, tables_dir, grains=[SERIES_GRAIN])
    return series.live_series(log, SERIES_SOURCE, SERIES_SYMBOL, SERIES_START, SERIES_END)


def low_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain: the oldest of the series' newest stored windows, and the merge cutoff."""
    return low_water_marks(spark, stored(spark, tables_dir)).select("grain", "low_water_mark", "cutoff")


def changelog_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog versions at or after each grain's cutoff: what a merge must consider."""
    marks = low_water_marks(spark, stored(spark, tables_dir))
    return lookback(changelog(spark, tables_dir, grains=list(CHANGELOG_GRAINS)), marks).select(
        *DECODED_CANDLE_COLUMNS
    )


def _load_grain_tables(spark: SparkSession, stored_df: DataFrame, root: str) -> None:
    for g in CHANGELOG_GRAINS:
        tables.write_candle_table(stored_df.where(F.col("grain") == g), tables.candle_table_path(root, g))


def _read_grain_tables(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for g in CHANGELOG_GRAINS:
        df = tables.read_candle_table(spark, tables.candle_table_path(root, g), g)
        out = df if out is None else out.unionByName(df)
    return out.select(*STORED_TABLE_COLUMNS)


def merge_grain(spark: SparkSession, root: str, grain: str, log: DataFrame, staging: str) -> None:
    """One scheduled merge of a grain's changelog into its candle table.

    The cutoff comes from the table as it is now; a missing or empty table
    takes every version.  Only the days the updates touch are rewritten.
    """
    path = tables.candle_table_path(root, grain)
    tables.finish_swaps(spark, path, tables.CANDLE_TABLE_PARTITIONS)
    if tables.table_exists(spark, path):
        target = tables.read_candle_table(spark, path, grain)
    else:
        target = spark.createDataFrame([], tables.schema_for(CANDLE_COLUMNS)).withColumn("grain", F.lit(grain))
    marks = low_water_marks(spark, target, [grain])
    kept = lookback(log.where(F.col("grain") == grain), marks, keep_all_when_empty=True)
    tables.upsert_candle_table(spark, path, newest_updates(kept), staging)


def candle_changelog_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run: merge each grain's newest changelog versions from its cutoff on.

    The stored candles are first loaded into one table per grain (partitioned
    by day); each grain is then merged into its own table.
    """
    root = run_dir(spark, "candle_changelog_merge")
    _load_grain_tables(spark, stored(spark, tables_dir), root)
    for g in CHANGELOG_GRAINS:
        merge_grain(spark, root, g, changelog(spark, tables_dir, grains=[g]), os.path.join(root, "_staging", f"{g}"))
    return _read_grain_tables(spark, root)


def candle_table_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds every grain's table from the whole retained changelog, replacing it.

    The stored candles are loaded into one table per grain first; each table is
    then overwritten as a whole by the newest changelog versions.
    """
    root = run_dir(spark, "candle_table_full_refresh")
    _load_grain_tables(spark, stored(spark, tables_dir), root)
    for g in CHANGELOG_GRAINS:
        latest = newest_updates(changelog(spark, tables_dir, grains=[g]))
        tables.write_candle_table(latest, tables.candle_table_path(root, g), "overwrite")
    return _read_grain_tables(spark, root)


def changelog_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog churn per grain and day."""
    cols = ["grain", "source", "symbol", "window_start_ts", "window_end_ts", "_timestamp"]
    return version_stats(changelog(spark, tables_dir, cols + ["_partition", "_offset"])).select(
        "grain", "window_date", "candles", "versions", "max_versions", "late_versions", "tied_versions"
    )


def candle_invariant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles that break a candle rule, naming each broken rule."""
    return series.invariant_violations(stored(spark, tables_dir), CHANGELOG_GRAINS)


def stored_vs_live_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles against the compacted changelog: one-sided or differing keys."""
    live = latest_versions(changelog(spark, tables_dir, grains=list(CHANGELOG_GRAINS)))
    st = stored(spark, tables_dir).where(F.col("grain").isin(list(CHANGELOG_GRAINS)))
    compare = ["window_end_ts", "open", "high", "low", "close", "volume"]
    d = series.candle_diff(st, live, compare, "stored_only", "changelog_only", ["close", "volume"])
    return d.select(
        "grain",
        "source",
        "symbol",
        "window_start_ts",
        "status",
        F.col("l_close").alias("stored_close"),
        F.col("r_close").alias("live_close"),
        F.col("l_volume").alias("stored_volume"),
        F.col("r_volume").alias("live_volume"),
    )


def recomputed_changelog_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles of the four changelog grains recomputed from the ticks.

    Minute candles are built from one read of the ticks and kept with their
    first/last arrival keys; the coarser grains roll up from them.
    """
    minute = keep_order_keys(candles(ticks(spark, tables_dir, TICK_CANDLE_INPUT), "1minute", keep_keys=True))
    ten = rollup(minute, "10minute")
    hour = keep_order_keys(rollup(minute, "1hour"))
    day = rollup(hour, "1day")
    out = None
    for name, df in [("1minute", minute), ("10minute", ten), ("1hour", hour), ("1day", day)]:
        df = df.select(*CANDLE_COLUMNS).withColumn("grain", F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out


def stored_vs_ticks_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles against candles recomputed from the ticks themselves."""
    recomputed = recomputed_changelog_grains(spark, tables_dir)
    st = stored(spark, tables_dir).where(F.col("grain").isin(list(CHANGELOG_GRAINS)))
    compare = ["open", "high", "low", "close", "volume"]
    d = series.candle_diff(st, recomputed, compare, "stored_only", "ticks_only", ["volume"])
    return d.select(
        "grain",
        "source",
        "symbol",
        "window_start_ts",
        "status",
        F.col("l_volume").alias("stored_volume"),
        F.col("r_volume").alias("tick_volume"),
    )



def scheduled_candle_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables after replaying every five-minute merge over the changelog's history.

    Runs start at the first 5-minute boundary at or after the earliest
    changelog message and end at the first one at or after the latest; each
    run merges what was visible then, from the cutoff of the table as it
    stood.  See :mod:`candlewright.operators.schedule` for how the runs are
    replayed without one job per run.
    """
    from candlewright.operators.schedule import replay_grain, run_bounds
    from candlewright.plans.common import candle_messages

    bounds = run_bounds(candle_messages(spark, tables_dir))
    st = stored(spark, tables_dir)
    if bounds is None:  # no run had anything to merge
        return st.where(F.col("grain").isin(list(CHANGELOG_GRAINS))).select(*STORED_TABLE_COLUMNS)
    first_us, last_run = bounds
    out = None
    for g in CHANGELOG_GRAINS:
        df = replay_grain(st.where(F.col("grain") == g), changelog(spark, tables_dir, grains=[g]), g, first_us, last_run)
        df = df.withColumn("grain", F.lit(g))
        out = df if out is None else out.unionByName(df)
    return out.select(*STORED_TABLE_COLUMNS)


def filled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard series with a row for every minute, carrying the last close through empty minutes."""
    return series.filled_series(
        stored(spark, tables_dir), SERIES_GRAIN, SERIES_SOURCE, SERIES_SYMBOL, SERIES_START, SERIES_END
    )


def stored_candle_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grain's candle table after correcting it from the ticks themselves.

    The stored candles are first loaded into one table per grain.  Candles
    recomputed from the ticks are added where none is stored and replace those
    that hold no more ticks; other stored candles stay, since the topic no
    longer has all their ticks.  Only the days that change are rewritten.
    """
    root = run_dir(spark, "stored_candle_repair")
    _load_grain_tables(spark, stored(spark, tables_dir), root)
    key = ["grain", *CANDLE_KEY]
    known = _read_grain_tables(spark, root).select(*key, F.col("volume").alias("stored_volume"))
    better = recomputed_changelog_grains(spark, tables_dir).join(known, key, "left")
    better = better.where(F.col("stored_volume").isNull() | (F.col("volume") >= F.col("stored_volume")))
    staged = os.path.join(root, "_staging", "better")
    better.select(*STORED_TABLE_COLUMNS).write.parquet(staged)
    for g in CHANGELOG_GRAINS:
        updates = spark.read.parquet(staged).where(F.col("grain") == g)
        tables.upsert_candle_table(spark, tables.candle_table_path(root, g), updates, os.path.join(root, "_staging", g))
    return _read_grain_tables(spark, root)
