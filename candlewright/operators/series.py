"""Serving queries and candle audits: one series over a time range, labels, diffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions.timestamps import EPOCH, as_utc, is_aligned, window_end
from candlewright.grains import grain
from candlewright.operators.changelog import latest_versions

SERIES_COLUMNS = ["time", "open", "high", "low", "close", "volume"]


def filter_series(df: DataFrame, source: str, symbol: str) -> DataFrame:
    """Rows of one series; exact text, so the filter reaches the Parquet scan."""
    return df.where((F.col("source") == F.lit(source)) & (F.col("symbol") == F.lit(symbol)))


def filter_time_range(df: DataFrame, start: dt.datetime, end: dt.datetime, col: str = "window_start_ts") -> DataFrame:
    """Candles whose window start lies in [start, end], both ends inclusive."""
    return df.where(F.col(col).between(F.lit(as_utc(start)), F.lit(as_utc(end))))


def stored_series(
    stored: DataFrame, grain_name: str, source: str, symbol: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """One series' stored candles in a time range, oldest first."""
    rows = filter_time_range(filter_series(stored.where(F.col("grain") == grain_name), source, symbol), start, end)
    return rows.select(F.col("window_start_ts").alias("time"), *SERIES_COLUMNS[1:]).orderBy("time")


def live_series(
    changelog: DataFrame, source: str, symbol: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """One series straight from a grain's changelog: newest version per window, oldest first."""
    rows = filter_time_range(filter_series(changelog, source, symbol), start, end)
    latest = latest_versions(rows, ["window_start_ts"])
    return latest.select(F.col("window_start_ts").alias("time"), *SERIES_COLUMNS[1:]).orderBy("time")


def candle_direction(candles: DataFrame) -> DataFrame:
    """'up' when close >= open, 'down' when close < open, null when either is null."""
    d = F.when(F.col("close") >= F.col("open"), "up").when(F.col("close") < F.col("open"), "down")
    return candles.select("grain", "source", "symbol", "window_start_ts", d.alias("direction"))


def preview(candles: DataFrame, n: int) -> DataFrame:
    """The first ``n`` candles in (source, symbol, window start) order.

    A top-n sort: each task keeps its own first ``n`` rows before the final
    merge, so the cost does not grow with the table beyond one scan.
    """
    return candles.orderBy("source", "symbol", "window_start_ts").limit(n)


# Candle rules, in the order they are reported.
INVARIANT_RULES = [
    "null_price",
    "low_above_high",
    "open_outside",
    "close_outside",
    "no_volume",
    "bad_end",
    "misaligned",
]


def invariant_violations(stored: DataFrame, grains: tuple[str, ...]) -> DataFrame:
    """Stored candles that break a candle rule, with the broken rules' names joined by ','."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))

    def by_grain(make):
        out = None
        for name in grains:
            e = make(grain(name))
            out = F.when(F.col("grain") == name, e) if out is None else out.when(F.col("grain") == name, e)
        return out

    checks = {
        "null_price": o.isNull() | h.isNull() | l.isNull() | c.isNull(),
        "low_above_high": l > h,
        "open_outside": (o < l) | (o > h),
        "close_outside": (c < l) | (c > h),
        "no_volume": F.col("volume") < 1,
        "bad_end": F.col("window_end_ts") != by_grain(lambda g: window_end(F.col("window_start_ts"), g)),
        "misaligned": ~by_grain(lambda g: is_aligned(F.col("window_start_ts"), g)),
    }
    flags = [F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in INVARIANT_RULES]
    return (
        stored.where(F.col("grain").isin(list(grains)))
        .select("grain", "source", "symbol", "window_start_ts", F.concat_ws(",", *flags).alias("violations"))
        .where(F.col("violations") != "")
    )


def candle_diff(
    left: DataFrame,
    right: DataFrame,
    compare: list[str],
    left_status: str,
    right_status: str,
    carry: list[str],
) -> DataFrame:
    """Keys on one side only or differing in ``compare`` (two nulls are equal).

    Both sides carry (grain, source, symbol, window_start_ts) and the compared
    columns; ``carry`` columns come out as ``l_<c>`` and ``r_<c>``.
    """
    key = ["grain", "source", "symbol", "window_start_ts"]
    cols = sorted(set(compare) | set(carry))
    l = left.select(*key, *[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("_in_l"))
    r = right.select(*key, *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_in_r"))
    j = l.join(r, key, "full")
    same = None
    for c in compare:
        eq = F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
        same = eq if same is None else same & eq
    status = (
        F.when(F.col("_in_r").isNull(), F.lit(left_status))
        .when(F.col("_in_l").isNull(), F.lit(right_status))
        .when(~same, F.lit("different"))
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull())



def filled_series(
    stored: DataFrame, grain_name: str, source: str, symbol: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """One series with a row for every window in [start, end], for evenly spaced charts.

    Windows without a stored candle carry the last known close as open, high,
    low and close, with volume 0 and ``filled`` true; before any known candle
    the prices are null.  The close carried into the range comes from the
    newest candle before ``start`` (one row), so history is not scanned into a
    window; the grid holds one row per window of the range.
    """
    g = grain(grain_name)
    if g.kind != "fixed":
        raise ValueError("filled series need a fixed-width grain")
    spark = stored.sparkSession
    rows = filter_series(stored.where(F.col("grain") == grain_name), source, symbol)
    in_range = filter_time_range(rows, start, end)
    start, end = as_utc(start), as_utc(end)
    seed = rows.where((F.col("window_start_ts") < F.lit(start)) & F.col("close").isNotNull()).agg(
        F.max_by("close", "window_start_ts").alias("close"), F.lit(True).alias("_seed")
    )
    first_us = int((start - EPOCH).total_seconds() * 1_000_000)
    first_us = -(-first_us // g.micros) * g.micros
    end_us = int((end - EPOCH).total_seconds() * 1_000_000)
    n = max(0, (end_us - first_us) // g.micros + 1)
    grid = spark.range(n).select(F.timestamp_micros(F.lit(first_us) + F.col("id") * F.lit(g.micros)).alias("time"))
    joined = grid.join(
        in_range.select(F.col("window_start_ts").alias("time"), "open", "high", "low", "close", "volume"), "time", "left"
    )
    seeded = joined.unionByName(
        seed.select(
            F.lit(None).cast("timestamp").alias("time"),
            F.lit(None).cast("double").alias("open"),
            F.lit(None).cast("double").alias("high"),
            F.lit(None).cast("double").alias("low"),
            "close",
            F.lit(None).cast("bigint").alias("volume"),
        )
    )
    # One series over a bounded range: the grid is ordered in one window.
    upto = Window.orderBy(F.col("time").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last("close", ignorenulls=True).over(upto)
    missing = F.col("volume").isNull()
    out = seeded.select(
        "time",
        F.when(missing, carried).otherwise(F.col("open")).alias("open"),
        F.when(missing, carried).otherwise(F.col("high")).alias("high"),
        F.when(missing, carried).otherwise(F.col("low")).alias("low"),
        F.when(missing, carried).otherwise(F.col("close")).alias("close"),
        F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
        missing.alias("filled"),
    )
    return out.where(F.col("time").isNotNull()).orderBy("time")
