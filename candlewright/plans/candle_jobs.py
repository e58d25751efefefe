"""Candle jobs over the tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.operators.candles import TICK_CANDLE_INPUT, candles
from candlewright.plans.common import ticks


def grain_candles(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """Candles of one grain over all valid ticks, first and last by arrival."""
    return candles(ticks(spark, tables_dir, TICK_CANDLE_INPUT), grain)


def candles_1minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 1-minute candles per source and symbol."""
    return grain_candles(spark, tables_dir, "1minute")


def candles_5minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 5-minute candles per source and symbol."""
    return grain_candles(spark, tables_dir, "5minute")


def candles_10minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 10-minute candles per source and symbol."""
    return grain_candles(spark, tables_dir, "10minute")


def candles_15minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 15-minute candles per source and symbol."""
    return grain_candles(spark, tables_dir, "15minute")


def candles_30minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 30-minute candles per source and symbol."""
    return grain_candles(spark, tables_dir, "30minute")


def candles_1hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling hourly candles per source and symbol."""
    return grain_candles(spark, tables_dir, "1hour")


def candles_3hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 3-hour candles per source and symbol."""
    return grain_candles(spark, tables_dir, "3hour")


def candles_4hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 4-hour candles per source and symbol."""
    return grain_candles(spark, tables_dir, "4hour")


def candles_1day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling daily candles per source and symbol (UTC days)."""
    return grain_candles(spark, tables_dir, "1day")


def candles_1week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly candles, weeks starting Monday 00:00 UTC."""
    return grain_candles(spark, tables_dir, "1week")


def candles_1month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month candles."""
    return grain_candles(spark, tables_dir, "1month")


def candles_event_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute candles with open and close by event time, as the batch minute load defines them."""
    from candlewright.operators.candles import event_order_minute_candles

    return event_order_minute_candles(ticks(spark, tables_dir, TICK_CANDLE_INPUT))


def ticks_with_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick with the event-ordered candle of its minute, one row per tick."""
    from candlewright.operators.candles import ticks_with_candle as attach

    return attach(ticks(spark, tables_dir, TICK_CANDLE_INPUT))


def hopping_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute candles starting every minute, first and last by arrival."""
    from candlewright.operators.candles import hopping_candles as hop

    return hop(ticks(spark, tables_dir, TICK_CANDLE_INPUT), 10, 1)


def hopping_candles_all_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling prices: candles over the last minute, 10 minutes, hour and day, one starting every minute.

    The ticks are read once, into minute candles; every size is built from these
    and written to its own table.  Returns the union of the tables, tagged with
    their size.
    """
    from functools import reduce

    from candlewright.grains import CHANGELOG_GRAINS, GRAINS
    from candlewright.operators.candles import sliding_candles
    from candlewright.schemas import CANDLE_COLUMNS
    from candlewright.session import run_dir

    root = run_dir(spark, "hopping_candles_all_sizes")
    candles(ticks(spark, tables_dir, TICK_CANDLE_INPUT), "1minute", keep_keys=True).write.parquet(f"{root}/minutes")
    minutes = spark.read.parquet(f"{root}/minutes")
    written = []
    for size in CHANGELOG_GRAINS:
        sliding_candles(minutes, GRAINS[size].minutes).write.parquet(f"{root}/hopping_{size}")
        written.append(spark.read.parquet(f"{root}/hopping_{size}").select(F.lit(size).alias("size"), *CANDLE_COLUMNS))
    return reduce(DataFrame.unionByName, written)


def candle_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages over 20 candles and volatility bands, for every series and dashboard grain."""
    from functools import reduce

    from candlewright.grains import CHANGELOG_GRAINS, GRAINS
    from candlewright.operators.candles import rollup
    from candlewright.operators.indicators import indicators
    from candlewright.session import run_dir

    root = run_dir(spark, "candle_indicators")
    candles(ticks(spark, tables_dir, TICK_CANDLE_INPUT), "1minute", keep_keys=True).write.parquet(f"{root}/minutes")
    minutes = spark.read.parquet(f"{root}/minutes")
    out = []
    for name in CHANGELOG_GRAINS:
        rows = indicators(minutes if name == "1minute" else rollup(minutes, name), GRAINS[name].micros)
        out.append(rows.select(
            F.lit(name).alias("grain"), "source", "symbol", "window_start_ts", "close",
            F.col("sma").alias("sma_20"), "band_low", "band_high", F.col("ema").alias("ema_20"),
        ))
    return reduce(DataFrame.unionByName, out)


def write_all_grains(spark: SparkSession, minute: DataFrame, root: str) -> DataFrame:
    """Write one candle table per grain from minute candles that carry order keys.

    Each coarser grain rolls up from the finest grain that tiles it; grains
    that feed others are persisted while they are needed and released after.
    Returns the union of the written tables, tagged with their grain.
    """
    from pyspark import StorageLevel

    from candlewright.grains import GRAINS, ROLLUP_SOURCE
    from candlewright.operators.candles import rollup
    from candlewright.schemas import CANDLE_COLUMNS
    from candlewright.sources import tables

    built: dict[str, DataFrame] = {"1minute": minute}
    sources_used = set(ROLLUP_SOURCE.values())
    persisted = []
    for name in GRAINS:
        if name not in built:
            built[name] = rollup(built[ROLLUP_SOURCE[name]], name)
        if name in sources_used:
            built[name] = built[name].persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(built[name])
        tables.write_candle_table(built[name], tables.candle_table_path(root, name), "overwrite")
    for df in persisted:
        df.unpersist()
    out = None
    for name in GRAINS:
        df = tables.read_candle_table(spark, tables.candle_table_path(root, name), name)
        out = df if out is None else out.unionByName(df)
    return out.select("grain", *CANDLE_COLUMNS)


def candles_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all eleven candle tables from one read of the ticks.

    Minute candles are computed once, with the arrival keys of their first
    and last priced tick; each coarser grain rolls up from the finest grain
    that tiles it.  Each grain is written to its own table and the union of
    the tables is returned.
    """
    from candlewright.session import run_dir

    minute = candles(ticks(spark, tables_dir, TICK_CANDLE_INPUT), "1minute", keep_keys=True)
    return write_all_grains(spark, minute, run_dir(spark, "candles_all_grains"))
