"""Incremental candle merges: cutoffs, lookback and upserts.

The scheduled merge reads only changelog versions whose window starts at or
after a cutoff: the oldest of the series' newest stored windows, minus one
grain.  A single stalled series therefore holds the cutoff back for all, and
corrections or new series older than the cutoff are skipped.  Within the
kept versions the newest of each candle overwrites the stored candle (values
and nulls alike) or is inserted; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.functions.timestamps import shift
from candlewright.grains import CHANGELOG_GRAINS, grain
from candlewright.operators.changelog import latest_versions
from candlewright.schemas import CANDLE_COLUMNS, CANDLE_KEY

EMPTY_TABLE_MARK = dt.datetime(1971, 1, 1, tzinfo=dt.timezone.utc)


def grain_frame(spark: SparkSession, grains=CHANGELOG_GRAINS) -> DataFrame:
    """One row per grain name: the fixed list the merge jobs run over."""
    return spark.createDataFrame([(g,) for g in grains], "grain string")


def shift_by_grain(c: Column, grain_col: Column, n: int, grains=CHANGELOG_GRAINS) -> Column:
    """``c`` moved by ``n`` of the row's own grain."""
    out = None
    for name in grains:
        expr = shift(c, grain(name), n)
        out = F.when(grain_col == name, expr) if out is None else out.when(grain_col == name, expr)
    return out


def low_water_marks(spark: SparkSession, stored: DataFrame, grains=CHANGELOG_GRAINS) -> DataFrame:
    """Per grain: the oldest of the series' newest stored windows, and the cutoff.

    ``low_water_mark`` is 1971-01-01 when a grain has no stored rows;
    ``cutoff`` is one grain earlier.  ``empty`` tells the two cases apart.
    """
    newest = stored.groupBy("grain", "source", "symbol").agg(F.max("window_start_ts").alias("newest"))
    oldest = newest.groupBy("grain").agg(F.min("newest").alias("mark"))
    # At most one row per grain on each side: a join with a proven size bound.
    marks = grain_frame(spark, grains).join(F.broadcast(oldest), "grain", "left")
    lwm = F.coalesce(F.col("mark"), F.lit(EMPTY_TABLE_MARK).cast("timestamp"))
    return marks.select(
        "grain",
        lwm.alias("low_water_mark"),
        shift_by_grain(lwm, F.col("grain"), -1, grains).alias("cutoff"),
        F.col("mark").isNull().alias("empty"),
    )


def lookback(changelog: DataFrame, marks: DataFrame, *, keep_all_when_empty: bool = False) -> DataFrame:
    """Changelog versions at or after their grain's cutoff (inclusive).

    ``marks`` has one row per grain, so it is broadcast.  With
    ``keep_all_when_empty`` a grain without stored rows keeps every version.
    """
    m = F.broadcast(marks.select("grain", "cutoff", "empty"))
    cond = F.col("window_start_ts") >= F.col("cutoff")
    if keep_all_when_empty:
        cond = cond | F.col("empty")
    return changelog.join(m, "grain").where(cond).drop("cutoff", "empty")


def upsert(target: DataFrame, updates: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Target rows without a matching update, plus every update.

    An update overwrites all value columns of its key; other target rows stay
    as they are.  Adaptive execution picks a broadcast join when the update
    side turns out small at run time, and a sort-merge join otherwise.
    """
    key = key or CANDLE_KEY
    cols = target.columns
    kept = target.join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*cols))


def newest_updates(changelog: DataFrame) -> DataFrame:
    """The newest version of each candle in the changelog, in candle-table columns."""
    return latest_versions(changelog).select(*CANDLE_COLUMNS, "grain")


def merge_changelog(
    spark: SparkSession, stored: DataFrame, changelog: DataFrame, grains=CHANGELOG_GRAINS
) -> DataFrame:
    """The candle tables after one scheduled merge of every grain (all in one plan)."""
    marks = low_water_marks(spark, stored, grains)
    kept = lookback(changelog, marks, keep_all_when_empty=True)
    updates = newest_updates(kept)
    return upsert(stored.select(*CANDLE_COLUMNS, "grain"), updates, ["grain", *CANDLE_KEY])

