"""Open/high/low/close/volume candles.

``candles`` is the one aggregation behind every grain.  Open and close come
from the first and last tick in one of two orders:

* ``arrival`` -- broker time, then topic partition, then offset.  Ticks with
  a null price are skipped, so open and close are the first and last prices
  that exist.  This is what the streaming candles emit.
* ``event`` -- event time first, then arrival.  Open and close are the price
  of the first and last tick even when that price is null, as the batch
  minute-candle load defines them.

High and low ignore null prices; volume counts every tick.  Windows without a
tick produce no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions.ordering import arrival_key
from candlewright.functions.timestamps import window_end, window_start
from candlewright.grains import GRAINS, Grain, grain
from candlewright.schemas import CANDLE_COLUMNS

TICK_CANDLE_INPUT = ["source", "symbol", "mid", "date_time", "_timestamp", "_partition", "_offset"]


def _as_grain(g: Grain | str) -> Grain:
    return g if isinstance(g, Grain) else grain(g)


def _arrival() -> Column:
    return F.when(F.col("mid").isNotNull(), arrival_key(F.col("_timestamp"), F.col("_partition"), F.col("_offset")))


def _event() -> Column:
    return F.struct("date_time", "_timestamp", "_partition", "_offset")


def _stream_window(g: Grain) -> Column:
    """``window()`` of the grain, for streaming plans.

    Streaming aggregations group by ``window()`` so that the watermark can
    close windows and evict their state.  Weeks start four days after the
    epoch (a Thursday), on Mondays.
    """
    offset = "5760 minutes" if g.kind == "week" else "0 minutes"
    return F.window("date_time", g.duration, g.duration, offset)


def candles(
    ticks: DataFrame,
    g: Grain | str,
    *,
    order: str = "arrival",
    keep_keys: bool = False,
    streaming: bool = False,
    keep_arrival: bool = False,
) -> DataFrame:
    """Candles per (source, symbol, window) of grain ``g``.

    ``keep_keys`` adds ``open_key``/``close_key``, the packed arrival keys of
    the ticks that gave open and close, so coarser grains can be rolled up
    from these candles (:func:`rollup`).  ``streaming`` groups by
    ``window()`` so a watermark can finalize windows.  ``keep_arrival`` adds
    ``_emitted``, the newest broker time among the candle's ticks.
    """
    g = _as_grain(g)
    if order == "arrival":
        key = _arrival()
    elif order == "event":
        key = _event()
        if keep_keys:
            raise ValueError("keys are only kept for arrival order")
    else:
        raise ValueError(f"order must be 'arrival' or 'event', not {order!r}")
    aggs = [
        F.min_by("mid", key).alias("open"),
        F.max("mid").alias("high"),
        F.min("mid").alias("low"),
        F.max_by("mid", key).alias("close"),
        F.count(F.lit(1)).alias("volume"),
    ]
    if keep_keys:
        aggs += [F.min(key).alias("open_key"), F.max(key).alias("close_key")]
    if keep_arrival:
        aggs.append(F.max("_timestamp").alias("_emitted"))
    if streaming and g.kind != "month":
        out = ticks.groupBy("source", "symbol", _stream_window(g).alias("w")).agg(*aggs)
        out = out.select(F.col("w.start").alias("window_start_ts"), F.col("w.end").alias("window_end_ts"), "*")
    else:
        out = (
            ticks.groupBy("source", "symbol", window_start(F.col("date_time"), g).alias("window_start_ts"))
            .agg(*aggs)
            .withColumn("window_end_ts", window_end(F.col("window_start_ts"), g))
        )
    extra = (["open_key", "close_key"] if keep_keys else []) + (["_emitted"] if keep_arrival else [])
    return out.select(*CANDLE_COLUMNS, *extra)


def rollup(finer: DataFrame, g: Grain | str) -> DataFrame:
    """Coarser candles from finer ones that carry ``open_key``/``close_key``.

    Exact when every finer window lies inside one coarser window, which holds
    for the pairs in :data:`candlewright.grains.ROLLUP_SOURCE`.
    """
    g = _as_grain(g)
    start = window_start(F.col("window_start_ts"), g)
    return (
        finer.groupBy("source", "symbol", start.alias("window_start_ts"))
        .agg(
            F.min_by("open", "open_key").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "close_key").alias("close"),
            F.sum("volume").alias("volume"),
            F.min("open_key").alias("open_key"),
            F.max("close_key").alias("close_key"),
        )
        .withColumn("window_end_ts", window_end(F.col("window_start_ts"), g))
        .select(*CANDLE_COLUMNS, "open_key", "close_key")
    )


def keep_order_keys(keyed: DataFrame) -> DataFrame:
    """The same candles, for use both as a result without their order keys and in :func:`rollup`.

    Spark drops columns that a use doesn't need before it shuffles, so two such
    uses would shuffle and aggregate everything below them twice.  The condition
    holds for every candle; as it reads the keys, both uses share one shuffle.
    """
    return keyed.where(F.col("open_key").isNull() | (F.col("open_key") <= F.col("close_key")))


def event_order_minute_candles(ticks: DataFrame) -> DataFrame:
    """Minute candles in event order, with the newest arrival time of each.

    Columns follow the minute candle table: ``date_time`` is the minute start
    and ``_kafka_timestamp`` the greatest broker time among its ticks.
    """
    g = GRAINS["1minute"]
    key = _event()
    return (
        ticks.groupBy("source", "symbol", window_start(F.col("date_time"), g).alias("minute"))
        .agg(
            F.min_by("mid", key).alias("open"),
            F.max("mid").alias("high"),
            F.min("mid").alias("low"),
            F.max_by("mid", key).alias("close"),
            F.count(F.lit(1)).alias("volume"),
            F.max("_timestamp").alias("_kafka_timestamp"),
        )
        .select(
            "source",
            "symbol",
            F.col("minute").alias("date_time"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "_kafka_timestamp",
        )
    )


def ticks_with_candle(ticks: DataFrame) -> DataFrame:
    """Every tick with the event-ordered candle of its minute, one row per tick.

    One window partitioning by (source, symbol, minute) serves all six window
    functions, so the ticks are shuffled once.
    """
    g = GRAINS["1minute"]
    t = ticks.withColumn("window_start_ts", window_start(F.col("date_time"), g))
    part = ["source", "symbol", "window_start_ts"]
    ordered = Window.partitionBy(*part).orderBy("date_time", "_timestamp", "_partition", "_offset")
    full = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole = Window.partitionBy(*part)
    return t.select(
        "_partition",
        "_offset",
        "source",
        "symbol",
        "date_time",
        "mid",
        "window_start_ts",
        F.first("mid").over(full).alias("open"),
        F.max("mid").over(whole).alias("high"),
        F.min("mid").over(whole).alias("low"),
        F.last("mid").over(full).alias("close"),
        F.count(F.lit(1)).over(whole).alias("volume"),
        F.max("_timestamp").over(whole).alias("_kafka_timestamp"),
    )


def hopping_candles(ticks: DataFrame, size_minutes: int = 10, advance_minutes: int = 1) -> DataFrame:
    """Overlapping candles: windows of ``size`` starting every ``advance``.

    Each tick is copied once per window holding it (``size / advance``
    copies) with ``explode(sequence(...))`` and then aggregated like a
    tumbling candle; the partial aggregate before the shuffle folds the copies
    of a busy series back down.
    """
    if size_minutes % advance_minutes:
        raise ValueError("size must be a whole number of advances")
    step = advance_minutes * 60_000_000
    n = size_minutes // advance_minutes
    us = F.unix_micros("date_time")
    last_start = us - F.pmod(us, F.lit(step))
    starts = F.sequence(last_start - F.lit((n - 1) * step), last_start, F.lit(step))
    key = _arrival()
    copies = ticks.select(
        "source",
        "symbol",
        "mid",
        key.alias("k"),
        F.explode(starts).alias("start_us"),
    )
    return (
        copies.groupBy("source", "symbol", "start_us")
        .agg(
            F.min_by("mid", "k").alias("open"),
            F.max("mid").alias("high"),
            F.min("mid").alias("low"),
            F.max_by("mid", "k").alias("close"),
            F.count(F.lit(1)).alias("volume"),
        )
        .select(
            F.timestamp_micros("start_us").alias("window_start_ts"),
            F.timestamp_micros(F.col("start_us") + F.lit(size_minutes * 60_000_000)).alias("window_end_ts"),
            "source",
            "symbol",
            "open",
            "high",
            "low",
            "close",
            "volume",
        )
    )


def sliding_candles(minutes: DataFrame, size_minutes: int) -> DataFrame:
    """Overlapping candles that start every minute, from minute candles that carry ``open_key``/``close_key``.

    Time is cut into blocks of the window's size.  A window then is the end of one
    block and the beginning of the next, so running totals from both ends of every
    block give all windows: each minute candle is used twice, whether a window
    holds ten minutes or a day.  A window without a tick has no row.  A group holds
    one series' block, never a whole series.
    """
    size = size_minutes
    minute = F.floor(F.unix_micros("window_start_ts") / 60_000_000)
    first = F.when(F.col("open_key").isNotNull(), F.struct("open_key", "open"))
    last = F.when(F.col("close_key").isNotNull(), F.struct("close_key", "close"))
    own = minutes.select(
        "source", "symbol", minute.alias("at"), F.floor(minute / size).alias("block"), F.lit(False).alias("next"),
        first.alias("first"), last.alias("last"), "high", "low", "volume",
    )
    # The first window that reaches a minute of the next block starts size - 1 minutes before it.
    ahead = own.where(F.pmod("at", F.lit(size)) < size - 1)
    ahead = ahead.withColumns({"at": F.col("at") - (size - 1), "block": F.col("block") - 1, "next": F.lit(True)})
    rows = own.unionByName(ahead)
    starts = F.sequence(F.col("block") * size, F.col("block") * size + (size - 1))
    grid = rows.select("source", "symbol", "block").distinct().withColumn("at", F.explode(starts)).withColumn("grid", F.lit(True))
    rows = grid.unionByName(rows, allowMissingColumns=True)

    series = Window.partitionBy("source", "symbol", "block")
    to_end = series.orderBy(F.desc("at"))  # from a start to the end of its block
    from_begin = series.orderBy("at")  # from the beginning of the next block to the window's end

    def both(total, combine, column):
        part = lambda is_next, frame: total(F.when(F.col("next") == F.lit(is_next), F.col(column))).over(frame)
        return combine(part(False, to_end), part(True, from_begin))

    summed = rows.select(
        "source", "symbol", "at", "grid",
        both(F.min, F.least, "first").alias("first"),
        both(F.max, F.greatest, "last").alias("last"),
        both(F.max, F.greatest, "high").alias("high"),
        both(F.min, F.least, "low").alias("low"),
        both(F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "volume").alias("volume"),
    )
    start = lambda shift: F.timestamp_micros((F.col("at") + shift) * 60_000_000)
    return summed.where("grid and volume > 0").select(
        start(0).alias("window_start_ts"), start(size).alias("window_end_ts"), "source", "symbol",
        F.col("first.open").alias("open"), "high", "low", F.col("last.close").alias("close"), "volume",
    )
