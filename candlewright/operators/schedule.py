"""Replaying the five-minute merge schedule without running every merge.

Runs happen at broker times ``t_k = B + 5 min * k``.  Run ``k`` sees the
changelog versions emitted up to ``t_k``, computes the cutoff from the table
as it stands (the oldest of the series' newest windows, minus one grain) and
upserts the newest visible version of every candle at or after the cutoff.

Running thousands of merges one after another would be one Spark job per
run.  Instead this module derives, for every candle, the last run that
admits it; its final value is its newest version visible at that run.

* A series' newest stored window only grows, and the newest visible window
  of a series already in the table is always above the cutoff, so it is
  admitted: the series' newest window before run ``k`` is
  ``M_s(k) = max(S_s, A_s(k-1))``, with ``S_s`` its newest stored window and
  ``A_s(j)`` its newest window visible at run ``j``.
* While the set of series in the table is fixed, every ``M_s`` is
  non-decreasing, so the cutoff is too, and a candle starting at ``w`` is
  admitted exactly for the runs before ``E(w + grain)``, the first run whose
  oldest-newest window exceeds ``w + grain``.  ``E(y)`` is the maximum over
  series of "first run where ``M_s`` exceeds ``y``": an upper envelope of
  non-decreasing step functions, which is a prefix maximum over their
  breakpoints sorted by ``y``.
* A series not yet in the table joins at the first run where its newest
  visible window reaches the cutoff.  Joins can move the cutoff back, so the
  schedule is cut into phases at the runs where series join; each phase
  needs one envelope, and the phase boundaries are found one scalar at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions.ordering import version_key
from candlewright.functions.timestamps import shift
from candlewright.grains import grain as grain_of
from candlewright.schemas import CANDLE_COLUMNS

RUN_MICROS = 5 * 60 * 1_000_000
NEVER = 1 << 40  # a run index after every real run
LONG_AGO = dt.datetime(1, 1, 1)
SERIES = ["source", "symbol"]


def run_bounds(all_messages: DataFrame) -> tuple[int, int] | None:
    """(first run time in epoch microseconds, index of the last run) of the schedule; None without messages."""
    r = all_messages.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    lo, hi = r[0], r[1]
    if lo is None:
        return None
    first = -(-lo // RUN_MICROS) * RUN_MICROS
    last = max(0, -(-(hi - first) // RUN_MICROS))
    return first, last


def run_index(ts: Column, first_us: int) -> Column:
    """Index of the first run at or after ``ts``."""
    d = F.unix_micros(ts) - F.lit(first_us)
    return F.greatest(F.lit(0).cast("bigint"), F.ceil(d / F.lit(RUN_MICROS)).cast("bigint"))


def prefix_max(points: DataFrame) -> DataFrame:
    """Running maximum of ``val`` over ascending ``y`` (rows ``y``, ``e``).

    Computed per calendar day of ``y`` and then offset by the maximum of all
    earlier days, so no task holds the whole sequence.
    """
    day = points.withColumn("_day", F.date_trunc("day", "y"))
    inner = Window.partitionBy("_day").orderBy("y").rowsBetween(Window.unboundedPreceding, 0)
    day = day.withColumn("_in", F.max("val").over(inner))
    days = day.groupBy("_day").agg(F.max("val").alias("_dmax"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.max("_dmax").over(earlier)).select("_day", "_before")
    # One row per calendar day of the schedule: bounded by the calendar, not the data.
    out = day.join(F.broadcast(days), "_day")
    return out.select("y", F.coalesce(F.greatest("_in", "_before"), F.lit(0).cast("bigint")).alias("e"))


def window_runs(versions: DataFrame) -> DataFrame:
    """Per (series, window): ``f`` the first run that sees it and ``h`` the first run
    whose newest visible window of the series is at least this window."""
    per_window = versions.groupBy(*SERIES, "window_start_ts").agg(F.min("run").alias("f"))
    above = Window.partitionBy(*SERIES).orderBy(F.desc("window_start_ts")).rowsBetween(Window.unboundedPreceding, 0)
    return per_window.withColumn("h", F.min("f").over(above))


def breakpoints(windows: DataFrame, members: DataFrame) -> DataFrame:
    """Step-function breakpoints ``(y, val)`` of the series in the table.

    ``members`` has one row per series in the table with ``newest`` (its newest
    stored window; ``LONG_AGO`` when it has none).  For ``y`` between two
    consecutive windows above ``newest`` the first run where the series'
    newest window exceeds ``y`` is one after ``h`` of the upper window; past
    its last window, never.
    """
    w = windows.join(members, SERIES)
    prev = Window.partitionBy(*SERIES).orderBy("window_start_ts")
    w = w.withColumn("_prev", F.lag("window_start_ts").over(prev))
    lo = F.greatest(F.coalesce("_prev", F.lit(LONG_AGO).cast("timestamp")), F.col("newest"))
    steps = w.where(F.col("window_start_ts") > F.col("newest")).select(lo.alias("y"), (F.col("h") + 1).alias("val"))
    last = w.groupBy(*SERIES).agg(F.max("window_start_ts").alias("top"), F.first("newest").alias("newest"))
    tops = last.select(F.greatest("top", "newest").alias("y"), F.lit(NEVER).cast("bigint").alias("val"))
    only_stored = members.join(windows.select(*SERIES).distinct(), SERIES, "left_anti").select(
        F.col("newest").alias("y"), F.lit(NEVER).cast("bigint").alias("val")
    )
    return steps.unionByName(tops).unionByName(only_stored)


def envelope(bps: DataFrame, queries: DataFrame) -> DataFrame:
    """``E(y)`` at every query ``y``: the largest breakpoint value at or below ``y``."""
    pts = bps.unionByName(queries.select("y", F.lit(None).cast("bigint").alias("val")))
    pts = pts.groupBy("y").agg(F.max("val").alias("val"))
    return prefix_max(pts)


def replay_grain(stored: DataFrame, versions: DataFrame, grain_name: str, first_us: int, last_run: int) -> DataFrame:
    """The grain's table after every scheduled merge (stored rows plus admitted candles).

    Each phase's inputs are checkpointed (to the session's checkpoint folder)
    so the plan does not grow with the number of phases.
    """
    from candlewright.session import shared_dir

    shared_dir(versions.sparkSession)
    g = grain_of(grain_name)
    versions = versions.withColumn("run", run_index(F.col("_timestamp"), first_us)).checkpoint()
    windows = window_runs(versions).checkpoint()
    keys = versions.groupBy(*SERIES, "window_start_ts").agg(F.min("run").alias("first_run"))
    key_y = keys.select(shift(F.col("window_start_ts"), g, 1).alias("y")).distinct()
    keys = keys.checkpoint()
    members = stored.groupBy(*SERIES).agg(F.max("window_start_ts").alias("newest"))
    phases: list[tuple[int, int, DataFrame | None]] = []
    start = 0
    if stored.limit(1).count() == 0:
        k0 = versions.agg(F.min("run")).first()[0]
        if k0 is None:
            return stored.select(*CANDLE_COLUMNS)
        phases.append((k0, k0 + 1, None))
        joined = versions.where(F.col("run") <= k0).groupBy(*SERIES).agg(
            F.lit(LONG_AGO).cast("timestamp").alias("newest")
        )
        members = joined
        start = k0 + 1
    while start <= last_run:
        members = members.checkpoint()
        bps = breakpoints(windows, members)
        candidates = _join_candidates(windows, members, start)
        queries = key_y.unionByName(candidates.select(shift(F.col("reach"), g, 1).alias("y"))).distinct()
        env = envelope(bps, queries).checkpoint()
        joins = candidates.join(env, shift(candidates["reach"], g, 1) == env["y"]).where(F.col("run") < F.col("e"))
        first_join = joins.agg(F.min("run")).first()[0]
        end = last_run + 1 if first_join is None or first_join > last_run else first_join + 1
        phases.append((start, end, env))
        if end > last_run:
            break
        new = joins.where(F.col("run") == first_join).select(*SERIES).distinct()
        members = members.unionByName(new.withColumn("newest", F.lit(LONG_AGO).cast("timestamp")))
        start = end
    last = None
    for a, b, env in phases:
        if env is None:
            k = keys.where(F.col("first_run") <= a).select(*SERIES, "window_start_ts", F.lit(a).alias("k"))
        else:
            looked = keys.join(env, shift(keys["window_start_ts"], g, 1) == env["y"])
            k = looked.select(
                *SERIES, "window_start_ts", "first_run", (F.least(F.lit(b), F.col("e")) - 1).alias("k")
            ).where(F.col("k") >= F.greatest(F.lit(a), F.col("first_run"))).drop("first_run")
        last = k if last is None else last.unionByName(k)
    admitted = last.groupBy(*SERIES, "window_start_ts").agg(F.max("k").alias("k"))
    visible = versions.join(admitted, [*SERIES, "window_start_ts"]).where(F.col("run") <= F.col("k"))
    vk = version_key(F.col("_timestamp"), F.col("_offset"), F.col("_partition"))
    values = ["window_end_ts", "open", "high", "low", "close", "volume"]
    newest = visible.withColumn("_vk", vk).groupBy(*SERIES, "window_start_ts").agg(
        *[F.max_by(c, "_vk").alias(c) for c in values]
    )
    kept = stored.join(newest.select(*SERIES, "window_start_ts"), [*SERIES, "window_start_ts"], "left_anti")
    return kept.select(*CANDLE_COLUMNS).unionByName(newest.select(*CANDLE_COLUMNS))


def _join_candidates(windows: DataFrame, members: DataFrame, start: int) -> DataFrame:
    """For series not in the table: each run from ``start`` on where the newest
    visible window steps up (``run``) and that window (``reach``)."""
    outside = windows.join(members.select(*SERIES), SERIES, "left_anti")
    at = outside.withColumn("run", F.greatest(F.lit(start).cast("bigint"), F.col("h")))
    upto = Window.partitionBy(*SERIES).orderBy("run").rangeBetween(Window.unboundedPreceding, 0)
    return at.withColumn("reach", F.max("window_start_ts").over(upto)).select(*SERIES, "run", "reach").distinct()
