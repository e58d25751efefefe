"""Chart indicators over candles: moving averages and volatility bands.

A series is worked on in blocks of candles, so that no task holds a whole series.
Every block also gets the last candles of the block before it: enough for a
moving average of twenty, and for an exponential one as far back as a double
can tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 20
BLOCK = 2048
OVERLAP = 400
"""Candles taken over from the block before; one further back counts less than 1e-17 in an exponential average of 20."""
SERIES = ["source", "symbol"]


def numbered(candles: DataFrame, window_micros: int, block: int = BLOCK) -> DataFrame:
    """``candles`` with their number ``n`` in their series, counted from 0 on in order of time.

    Candles are numbered within stretches of time and moved up by the number of
    candles in all earlier stretches.
    """
    rows = candles.withColumn("stretch", F.floor(F.unix_micros("window_start_ts") / (window_micros * block)))
    stretch = [*SERIES, "stretch"]
    within = F.row_number().over(Window.partitionBy(*stretch).orderBy("window_start_ts")) - 1
    before = Window.partitionBy(*SERIES).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*stretch).agg(F.count("*").alias("count"))
    starts = counts.select(*stretch, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return rows.withColumn("within", within).join(starts, stretch).withColumn("n", F.col("start") + F.col("within")).drop("stretch", "within", "start")


def indicators(candles: DataFrame, window_micros: int, span: int = SPAN, block: int = BLOCK, overlap: int = OVERLAP) -> DataFrame:
    """Indicators of every candle that has a close: sma, band_low, band_high and ema, all over ``span`` candles.

    The simple average and the bands, two population standard deviations around it,
    are null until a series has ``span`` candles.  The exponential average starts at
    the first close.  Windows without a candle are skipped.  ``window_micros`` is
    the length of the candles' windows.
    """
    rows = numbered(candles.where(F.col("close").isNotNull()).select(*SERIES, "window_start_ts", "close"), window_micros, block)
    own = F.floor(F.col("n") / block)
    blocks = F.when(F.pmod("n", F.lit(block)) >= block - overlap, F.array(own, own + 1)).otherwise(F.array(own))
    rows = rows.withColumn("own", own).withColumn("block", F.explode(blocks))
    ordered = Window.partitionBy(*SERIES, "block").orderBy("n")
    last = ordered.rowsBetween(1 - span, 0)
    full = lambda c: F.when(F.col("n") >= span - 1, c)
    mean, deviation = F.avg("close").over(last), F.stddev_pop("close").over(last)
    # ema(n) = share * close(n) + rest * ema(n - 1): a sum of closes that each weigh 1 / rest more than the one before.
    share = 2 / (span + 1)
    rest = F.lit(1 - share)
    place = F.col("n") - F.col("block") * block
    weighted = F.col("close") * F.when(F.col("n") == 0, 1.0).otherwise(share) * F.pow(rest, -place)
    ema = F.sum(weighted).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) * F.pow(rest, place)
    out = rows.select(
        *SERIES, "window_start_ts", "close", full(mean).alias("sma"), full(mean - 2 * deviation).alias("band_low"),
        full(mean + 2 * deviation).alias("band_high"), ema.alias("ema"), (F.col("own") == F.col("block")).alias("kept"),
    )
    return out.where("kept").drop("kept")
