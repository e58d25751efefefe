"""Incremental tick and minute-candle loads, and their audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.operators import loads
from candlewright.plans.common import table, tick_messages, ticks
from candlewright.schemas import CANDLE_COLUMNS, DECODED_TICK_COLUMNS, TICK_COLUMNS
from candlewright.session import run_dir
from candlewright.sources import tables
from candlewright.sources.topics import decode_ticks


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest arrival time already in the tick table: where the next append starts."""
    return loads.high_water_mark(table(spark, tables_dir, "loaded_ticks"))


def ticks_after_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick messages strictly newer than the tick table's mark: what the next append adds.

    The mark is read first, so the arrival-time filter is a literal that
    reaches the topic scan and skips everything already loaded.
    """
    mark = loads.mark_value(table(spark, tables_dir, "loaded_ticks"))
    return decode_ticks(loads.after_mark(tick_messages(spark, tables_dir), mark), DECODED_TICK_COLUMNS)


def tick_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recurring raw tick load: append ticks that arrived after the mark.

    The existing table (the loaded ticks) is copied into a partitioned tick
    table first; the append then only adds new files.
    """
    path = os.path.join(run_dir(spark, "tick_table_append"), "ticks")
    loaded = table(spark, tables_dir, "loaded_ticks")
    tables.write_tick_table(tables.with_event_date(loaded), path, "overwrite")
    mark = loads.mark_value(tables.read_tick_table(spark, path))
    new = decode_ticks(loads.after_mark(tick_messages(spark, tables_dir), mark))
    tables.write_tick_table(tables.tick_table_rows(new), path, "append")
    return tables.read_tick_table(spark, path).select(*TICK_COLUMNS, "_kafka_timestamp")


def raw_tick_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every decodable tick once, resuming per partition after the highest archived offset."""
    path = os.path.join(run_dir(spark, "raw_tick_archive"), "raw_ticks")
    archived = table(spark, tables_dir, "archived_ticks")
    tables.write_raw_tick_table(tables.with_event_date(archived), path, "overwrite")
    append_to_archive(spark, tick_messages(spark, tables_dir), path)
    return tables.read_raw_tick_table(spark, path).drop("event_date")


def append_to_archive(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Appends the valid ticks after each partition's archive mark; a rerun adds nothing."""
    marks = loads.archive_marks(tables.read_raw_tick_table(spark, path))
    new = loads.after_archive_marks(decode_ticks(messages), marks)
    tables.write_raw_tick_table(tables.raw_tick_table_rows(new), path, "append")


def minute_candle_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute event-time minute candles for minutes touched by new ticks and upsert them.

    New ticks are those after the minute table's newest arrival time.  Each
    touched minute is rebuilt from all its ticks, whenever they arrived, and
    replaces every row of that minute; only the touched day/source/symbol
    partitions are rewritten.
    """
    root = run_dir(spark, "minute_candle_load")
    path = os.path.join(root, "candle_m1")
    bars = table(spark, tables_dir, "minute_bars")
    tables.write_minute_bars(bars, path, "overwrite")
    current = tables.read_minute_bars(spark, path)
    mark = loads.mark_value(current)
    msgs = tick_messages(spark, tables_dir)
    cols = ["source", "symbol", "mid", "date_time", "_timestamp", "_partition", "_offset"]
    new = decode_ticks(loads.after_mark(msgs, mark), cols)
    touched = loads.touched_minutes(new)
    rebuilt = loads.recompute_minutes(decode_ticks(msgs, cols), touched)
    rows = tables.with_event_date(rebuilt.select(*tables.MINUTE_BAR_COLUMNS))
    tables.upsert_partitions(
        spark,
        path,
        rows,
        ["source", "symbol", "date_time"],
        tables.MINUTE_BAR_PARTITIONS,
        os.path.join(root, "_staging"),
        tables.read_minute_bars,
        tables.write_minute_bars,
        replace=loads.replace_windows,
    )
    return tables.read_minute_bars(spark, path).drop("event_date")


def minute_bar_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse the per-tick minute table to one complete candle per minute; the result replaces it.

    The per-tick rows are loaded into the minute table first; the compacted
    rows are staged and then overwrite the table.
    """
    root = run_dir(spark, "minute_bar_compaction")
    path = os.path.join(root, "candle_m1")
    tables.write_minute_bars(table(spark, tables_dir, "minute_bars"), path, "errorifexists")
    staged = os.path.join(root, "_staging", "compacted")
    loads.compact_minute_bars(tables.read_minute_bars(spark, path)).write.parquet(staged)
    tables.write_minute_bars(spark.read.parquet(staged), path, "overwrite")
    return tables.read_minute_bars(spark, path).drop("event_date")


def candles_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily candles rebuilt from the raw archive alone, for when the topic has expired."""
    return loads.archive_daily_candles(table(spark, tables_dir, "archived_ticks")).select(*CANDLE_COLUMNS)


def tick_archive_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages missing from the archive, unexpected and repeated archive rows."""
    msgs = tick_messages(spark, tables_dir).where(F.col("topic") == "ticks")
    valid = decode_ticks(msgs, ["_partition", "_offset"])
    return loads.reconcile_archive(msgs, valid, table(spark, tables_dir, "archived_ticks"))


def loaded_tick_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks at or before the tick table's mark that the table lacks."""
    loaded = table(spark, tables_dir, "loaded_ticks")
    mark = loaded.agg(F.max("_kafka_timestamp")).first()[0]
    cols = ["source", "symbol", "mid", "number", "date_time", "receive_date_time", "_timestamp", "_partition", "_offset"]
    return loads.lost_by_mark(ticks(spark, tables_dir, cols), loaded, mark)


def minute_bars_vs_ticks_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes where the per-tick minute table disagrees with candles recomputed from the ticks."""
    cols = ["source", "symbol", "mid", "date_time", "_timestamp", "_partition", "_offset"]
    return loads.minute_bars_diff(table(spark, tables_dir, "minute_bars"), ticks(spark, tables_dir, cols))


def candles_all_grains_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eleven grains rebuilt from the raw tick archive alone, for recovery after topic retention.

    Minute candles are built once from the archive, keeping the order keys of
    their first and last priced tick; coarser grains roll up from them and
    each grain is written to its own table.
    """
    from candlewright.plans.candle_jobs import write_all_grains

    minute = loads.archive_candles(table(spark, tables_dir, "archived_ticks"), "1minute", keep_keys=True)
    return write_all_grains(spark, minute, run_dir(spark, "candles_all_grains_from_archive"))


def tick_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table with every message up to its newest arrival time once.

    Ticks that the recurring load skipped are added and those it loaded again
    are dropped; rows that the topic no longer holds stay as they are.
    """
    loaded = table(spark, tables_dir, "loaded_ticks").select(*tables.TICK_TABLE_COLUMNS)
    mark = loaded.agg(F.max(F.unix_micros("_kafka_timestamp"))).first()[0]
    arrived = ticks(spark, tables_dir).where(F.col("_timestamp") <= F.timestamp_micros(F.lit(mark).cast("long")))
    arrived = tables.tick_table_rows(arrived).select(*tables.TICK_TABLE_COLUMNS)
    held = arrived.distinct().toDF(*(f"held_{c}" for c in tables.TICK_TABLE_COLUMNS))
    same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in tables.TICK_TABLE_COLUMNS]
    path = os.path.join(run_dir(spark, "tick_table_repair"), "ticks")
    tables.write_tick_table(arrived.unionByName(loaded.join(held, same, "left_anti")), path, "overwrite")
    return tables.read_tick_table(spark, path).drop("event_date")
