"""Incremental tick loads and their audits.

Two ways to resume a load:

* by arrival time -- append ticks whose broker time is strictly after the
  newest arrival time already loaded (the high-water mark).  Cheap, but a
  message tied with the mark or held back in a lagging partition is lost.
* by topic position -- per partition, append ticks after the highest offset
  already archived.  Nothing is lost or loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewright.functions.ordering import arrival_key
from candlewright.functions.timestamps import EPOCH, as_utc, window_end, window_start
from candlewright.grains import GRAINS
from candlewright.operators.candles import event_order_minute_candles
from candlewright.schemas import CANDLE_COLUMNS

MINUTE = GRAINS["1minute"]


def high_water_mark(table: DataFrame, column: str = "_kafka_timestamp") -> DataFrame:
    """One row: the newest arrival time loaded, or 1970-01-01 for an empty table."""
    return table.agg(F.coalesce(F.max(column), F.lit(EPOCH).cast("timestamp")).alias("high_water_mark"))


def mark_value(table: DataFrame, column: str = "_kafka_timestamp") -> dt.datetime:
    """The high-water mark as a value, so it becomes a literal the scan can push down."""
    micros = high_water_mark(table, column).select(F.unix_micros("high_water_mark")).first()[0]
    return EPOCH + dt.timedelta(microseconds=micros)


def after_mark(messages: DataFrame, mark: dt.datetime) -> DataFrame:
    """Messages that arrived strictly after ``mark``; the filter reaches the Parquet scan."""
    return messages.where(F.col("timestamp") > F.lit(as_utc(mark)))


def archive_marks(archive: DataFrame) -> DataFrame:
    """Per topic partition, the highest offset already archived."""
    return archive.groupBy(F.col("_kafka_partition").alias("_partition")).agg(
        F.max("_kafka_offset").alias("_mark")
    )


def after_archive_marks(ticks: DataFrame, marks: DataFrame) -> DataFrame:
    """Ticks after their partition's archive mark (all of a partition without one).

    ``marks`` has one row per topic partition, a number fixed by the topic's
    configuration; it is broadcast after its size is checked.
    """
    from candlewright.operators.sizing import bounded_broadcast

    joined = ticks.join(bounded_broadcast(marks), "_partition", "left")
    return joined.where(F.col("_mark").isNull() | (F.col("_offset") > F.col("_mark"))).drop("_mark")


def touched_minutes(new_ticks: DataFrame) -> DataFrame:
    """(source, symbol, minute) windows that received a tick."""
    return new_ticks.select("source", "symbol", window_start(F.col("date_time"), MINUTE).alias("date_time")).distinct()


def recompute_minutes(ticks: DataFrame, touched: DataFrame) -> DataFrame:
    """Event-ordered minute candles of the touched windows, from all their ticks."""
    keyed = ticks.withColumn("_minute", window_start(F.col("date_time"), MINUTE))
    windows = touched.withColumnRenamed("date_time", "_minute")
    rows = keyed.join(windows, ["source", "symbol", "_minute"], "left_semi").drop("_minute")
    return event_order_minute_candles(rows)


def replace_windows(bars: DataFrame, candles: DataFrame) -> DataFrame:
    """Minute bars with every row of a recomputed window replaced by its one new row."""
    key = ["source", "symbol", "date_time"]
    kept = bars.join(candles.select(*key), key, "left_anti")
    return kept.unionByName(candles.select(*bars.columns))


def compact_minute_bars(bars: DataFrame) -> DataFrame:
    """One complete candle per (source, symbol, minute) from per-tick partial rows.

    Identical rows are one partial candle.  Several partials combine: open
    from the earliest load, close from the latest, the widest high and low,
    the summed volume and the newest arrival time.
    """
    partials = bars.select(
        "source", "symbol", "date_time", "open", "high", "low", "close", "volume", "_kafka_timestamp"
    ).distinct()
    return partials.groupBy("source", "symbol", "date_time").agg(
        F.min_by("open", "_kafka_timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_kafka_timestamp").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.max("_kafka_timestamp").alias("_kafka_timestamp"),
    )


def archive_ticks(archive: DataFrame) -> DataFrame:
    """Archived ticks shaped for candles: one row per topic position, ordered by
    event time then position (``_order``; null when the price is null)."""
    rows = archive.select("source", "symbol", "mid", "date_time", "_kafka_partition", "_kafka_offset").distinct()
    key = F.when(
        F.col("mid").isNotNull(), arrival_key(F.col("date_time"), F.col("_kafka_partition"), F.col("_kafka_offset"))
    )
    return rows.withColumn("_order", key)


def archive_candles(archive: DataFrame, g, *, keep_keys: bool = False) -> DataFrame:
    """Candles of a grain from the raw archive alone, ordered by event time then position."""
    from candlewright.grains import grain as grain_of

    g = grain_of(g) if isinstance(g, str) else g
    aggs = [
        F.min_by("mid", "_order").alias("open"),
        F.max("mid").alias("high"),
        F.min("mid").alias("low"),
        F.max_by("mid", "_order").alias("close"),
        F.count(F.lit(1)).alias("volume"),
    ]
    if keep_keys:
        aggs += [F.min("_order").alias("open_key"), F.max("_order").alias("close_key")]
    out = (
        archive_ticks(archive)
        .groupBy("source", "symbol", window_start(F.col("date_time"), g).alias("window_start_ts"))
        .agg(*aggs)
        .withColumn("window_end_ts", window_end(F.col("window_start_ts"), g))
    )
    return out.select(*CANDLE_COLUMNS, *(["open_key", "close_key"] if keep_keys else []))


def archive_daily_candles(archive: DataFrame) -> DataFrame:
    """Daily candles from the raw archive alone, ordered by event time then position."""
    return archive_candles(archive, GRAINS["1day"])


def reconcile_archive(messages: DataFrame, valid: DataFrame, archive: DataFrame) -> DataFrame:
    """Per topic partition: archive coverage against the topic.

    ``missing``: valid messages at or below the archive's highest offset with
    no archived row; ``extra``: archived positions with no valid message;
    ``repeated_rows``: archived rows beyond the first per position.
    """
    archived = archive.groupBy(
        F.col("_kafka_partition").alias("_partition"), F.col("_kafka_offset").alias("_offset")
    ).agg(F.count(F.lit(1)).alias("copies"))
    present = valid.select("_partition", "_offset").distinct().withColumn("is_valid", F.lit(True))
    both = archived.join(present, ["_partition", "_offset"], "full")
    maxes = archived.groupBy("_partition").agg(F.max("_offset").alias("archived_max_offset"))
    partitions = (
        messages.select(F.col("partition").alias("_partition"))
        .unionByName(archived.select("_partition"))
        .distinct()
    )
    from candlewright.operators.sizing import bounded_broadcast

    maxes = bounded_broadcast(maxes)
    flagged = both.join(maxes, "_partition", "left")
    per_partition = flagged.groupBy("_partition").agg(
        F.sum(
            F.when(
                F.col("is_valid") & F.col("copies").isNull() & (F.col("_offset") <= F.col("archived_max_offset")), 1
            ).otherwise(0)
        ).cast("bigint").alias("missing"),
        F.sum(F.when(F.col("copies").isNotNull() & F.col("is_valid").isNull(), 1).otherwise(0))
        .cast("bigint")
        .alias("extra"),
        F.sum(F.coalesce(F.col("copies") - 1, F.lit(0))).cast("bigint").alias("repeated_rows"),
    )
    out = partitions.join(maxes, "_partition", "left").join(per_partition, "_partition", "left")
    return out.select(
        F.col("_partition").alias("partition"),
        "archived_max_offset",
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce("extra", F.lit(0)).cast("bigint").alias("extra"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def _null_safe_match(left: list[tuple[str, str]]) -> Column:
    cond = None
    for a, b in left:
        c = F.col(a).eqNullSafe(F.col(b))
        cond = c if cond is None else cond & c
    return cond


def lost_by_mark(valid: DataFrame, loaded: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Valid ticks at or before the mark that the loaded table lacks (nulls match nulls)."""
    if mark is None:
        return valid.limit(0).select("_partition", "_offset", "_timestamp", "source", "symbol", "date_time")
    cols = ["source", "symbol", "mid", "number", "date_time", "receive_date_time"]
    right = loaded.select(*[F.col(c).alias(f"l_{c}") for c in cols], F.col("_kafka_timestamp").alias("l_ts"))
    left = valid.where(F.col("_timestamp") <= F.lit(as_utc(mark)))
    cond = _null_safe_match([(c, f"l_{c}") for c in cols] + [("_timestamp", "l_ts")])
    return left.join(right, cond, "left_anti").select(
        "_partition", "_offset", "_timestamp", "source", "symbol", "date_time"
    )



def minute_bars_diff(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Audit of the minute candle table against candles recomputed from the ticks.

    Ticks that arrived at or before the table's newest arrival time are
    recomputed into event-ordered minute candles; the table's rows are
    compacted (:func:`compact_minute_bars`).  One row per minute present on
    only one side (``bars_only``, ``ticks_only``) or differing in open, high,
    low, close or volume (``different``; two nulls are equal).  ``partials``
    counts the distinct partial candles the table holds for the minute, so a
    split load shows up as 2 or more.
    """
    seen = ticks.where(F.col("_timestamp") <= F.lit(as_utc(mark_value(bars))))
    recomputed = event_order_minute_candles(seen)
    partials = bars.select(*[c for c in bars.columns]).distinct().groupBy("source", "symbol", "date_time").agg(
        F.count(F.lit(1)).alias("partials")
    )
    compacted = compact_minute_bars(bars).join(partials, ["source", "symbol", "date_time"])
    key = ["source", "symbol", "date_time"]
    cols = ["open", "high", "low", "close", "volume"]
    b = compacted.select(*key, *[F.col(c).alias(f"b_{c}") for c in cols], "partials", F.lit(True).alias("_b"))
    t = recomputed.select(*key, *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_t"))
    j = b.join(t, key, "full")
    same = None
    for c in cols:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"t_{c}"))
        same = eq if same is None else same & eq
    status = (
        F.when(F.col("_t").isNull(), F.lit("bars_only"))
        .when(F.col("_b").isNull(), F.lit("ticks_only"))
        .when(~same, F.lit("different"))
    )
    return (
        j.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            *key,
            "status",
            F.col("b_volume").alias("bar_volume"),
            F.col("t_volume").alias("tick_volume"),
            F.coalesce("partials", F.lit(0)).cast("bigint").alias("partials"),
        )
    )
