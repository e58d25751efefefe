"""Candle changelogs: successive full versions of each candle.

A candle is keyed by (grain, source, symbol, window_start_ts).  Its newest
version is the one with the greatest emit time, ties broken by the greater
offset (and then partition), so a re-sent older version with a newer emit
time wins, as the scheduled merge has always treated it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions.ordering import version_key

VERSION_KEY = ["grain", "source", "symbol", "window_start_ts"]
VERSION_VALUES = ["window_end_ts", "open", "high", "low", "close", "volume"]


def rank_versions(changelog: DataFrame, key: list[str] | None = None, bucket_seconds: int = 60) -> DataFrame:
    """Numbers each candle's versions 1..n from newest to oldest (``version_rank``).

    A busy candle can have a version per tick, so its versions are not ranked
    in one task: they are split into emit-time buckets of ``bucket_seconds``,
    ranked within each bucket, and offset by the number of versions in later
    buckets (which all rank before them, emit time being the first order key).
    """
    key = key or VERSION_KEY
    order = [F.desc("_timestamp"), F.desc("_offset"), F.desc("_partition")]
    secs = F.unix_seconds("_timestamp")
    bucketed = changelog.withColumn("_bucket", secs - F.pmod(secs, F.lit(bucket_seconds)))
    local = Window.partitionBy(*key, "_bucket").orderBy(*order)
    ranked = bucketed.withColumn("_local", F.row_number().over(local))
    sizes = bucketed.groupBy(*key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(*key).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_later", F.coalesce(F.sum("_n").over(later), F.lit(0)))
    return (
        ranked.join(sizes.select(*key, "_bucket", "_later"), [*key, "_bucket"])
        .withColumn("version_rank", (F.col("_local") + F.col("_later")).cast("int"))
        .drop("_bucket", "_local", "_later")
    )


def latest_versions(changelog: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The newest version of each candle: one row per key with its values.

    A ``max_by`` per value column over one packed numeric version key keeps
    this a hash aggregate with a partial step before the shuffle, so a candle
    with thousands of versions is folded on the map side.
    """
    key = key or VERSION_KEY
    k = version_key(F.col("_timestamp"), F.col("_offset"), F.col("_partition"))
    return changelog.withColumn("_vk", k).groupBy(*key).agg(
        *[F.max_by(c, "_vk").alias(c) for c in VERSION_VALUES]
    )


def version_stats(changelog: DataFrame) -> DataFrame:
    """Changelog churn per grain and UTC day of the window start.

    ``candles``: distinct candles; ``versions``: versions; ``max_versions``:
    versions of the busiest candle; ``late_versions``: versions emitted at or
    after the window end; ``tied_versions``: versions sharing their emit time
    with another version of the same candle.
    """
    per_time = changelog.groupBy(*VERSION_KEY, "_timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("_timestamp") >= F.col("window_end_ts"), 1).otherwise(0)).alias("late"),
    )
    per_candle = per_time.groupBy(*VERSION_KEY).agg(
        F.sum("n").alias("versions"),
        F.sum("late").alias("late"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("tied"),
    )
    return per_candle.groupBy("grain", F.to_date("window_start_ts").alias("window_date")).agg(
        F.count(F.lit(1)).alias("candles"),
        F.sum("versions").cast("bigint").alias("versions"),
        F.max("versions").cast("bigint").alias("max_versions"),
        F.sum("late").cast("bigint").alias("late_versions"),
        F.sum("tied").cast("bigint").alias("tied_versions"),
    )
