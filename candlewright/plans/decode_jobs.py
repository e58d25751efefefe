"""Decoding, table-writing, publishing and table-management jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.grains import CHANGELOG_GRAINS
from candlewright.operators.recovery import repair_rejected
from candlewright.operators.series import preview
from candlewright.plans.common import changelog, table, tick_messages, ticks
from candlewright.session import run_dir
from candlewright.sources import publish, tables
from candlewright.sources.topics import quarantine_ticks
from candlewright.schemas import DECODED_TICK_COLUMNS


def tick_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tick messages as typed rows with topic position and arrival time."""
    return ticks(spark, tables_dir, DECODED_TICK_COLUMNS)


def tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable tick messages with the first reason each fails.

    The rejects are written beside the decoded ticks (``quarantine`` next to
    ``ticks`` in the run folder), so bad input is kept, not dropped.
    """
    out = run_dir(spark, "tick_quarantine")
    msgs = tick_messages(spark, tables_dir)
    tables.write_tick_table(tables.tick_table_rows(ticks(spark, tables_dir)), os.path.join(out, "ticks"), "overwrite")
    quarantine_ticks(msgs).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine")).select(
        "_partition", "_offset", "_timestamp", "raw", "reason"
    )


def rejected_tick_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs rejected tick messages whose faults are harmless and returns them as ticks.

    Their repaired payloads are published again (``topics`` in the run
    folder); all other rejects stay in ``quarantine`` as they were received.
    """
    out = run_dir(spark, "rejected_tick_recovery")
    staged = os.path.join(out, "repaired")
    repair_rejected(tick_messages(spark, tables_dir)).write.parquet(staged)
    repaired = spark.read.parquet(staged)
    recovered = repaired.where("recovered")
    publish.write_messages(recovered.select(F.lit(None).alias("key"), "value"), os.path.join(out, "topics"), topic="ticks")
    rest = repaired.where("not recovered").select("_partition", "_offset", "_timestamp", "raw", "reason")
    rest.write.parquet(os.path.join(out, "quarantine"))
    return recovered.select(*DECODED_TICK_COLUMNS)


def candle_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid candle versions of the four changelog topics."""
    return changelog(spark, tables_dir)


def tick_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes decoded ticks as a table partitioned by event day, source and symbol; reads it back."""
    path = os.path.join(run_dir(spark, "tick_table_write"), "ticks")
    tables.write_tick_table(tables.tick_table_rows(ticks(spark, tables_dir)), path, "append")
    return tables.read_tick_table(spark, path)


def raw_tick_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes decoded ticks with topic position, partitioned by event day and symbol; reads it back."""
    path = os.path.join(run_dir(spark, "raw_tick_table_write"), "raw_ticks")
    tables.write_raw_tick_table(tables.raw_tick_table_rows(ticks(spark, tables_dir)), path, "append")
    return tables.read_raw_tick_table(spark, path)


def tick_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes archived ticks as keyless JSON tick messages to a file sink; returns them."""
    archived = table(spark, tables_dir, "archived_ticks").distinct()
    msgs = publish.tick_messages(archived)
    sink = os.path.join(run_dir(spark, "tick_publish"), "topics")
    staged = os.path.join(sink, "_messages")
    msgs.write.mode("overwrite").parquet(staged)
    written = spark.read.parquet(staged)
    publish.write_messages(written, sink, topic="ticks")
    return written.select("_kafka_partition", "_kafka_offset", "key", "value")


def candle_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes stored candles as keyed JSON messages, one topic per grain; returns them."""
    stored = table(spark, tables_dir, "stored_candles")
    sink = os.path.join(run_dir(spark, "candle_publish"), "topics")
    staged = os.path.join(sink, "_messages")
    publish.candle_messages(stored).write.mode("overwrite").parquet(staged)
    written = spark.read.parquet(staged)
    publish.write_messages(written, sink)
    return written.select("topic", "key", "value", "source", "symbol", "window_start_ts")


def preview_table(spark: SparkSession, tables_dir: str, grain: str = "1hour", n: int = 10) -> DataFrame:
    """The first rows of a stored candle table in key order, so the look repeats exactly."""
    stored = table(spark, tables_dir, "stored_candles").where(F.col("grain") == grain)
    return preview(stored.drop("grain"), n)


RAW_TICK_DDL = (
    "source string, symbol string, ask double, bid double, mid double, ask_markup double, "
    "bid_markup double, is_tradable boolean, number bigint, date_time timestamp, "
    "receive_date_time timestamp, _kafka_partition int, _kafka_offset bigint, event_date date"
)


def table_setup(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Creates, replaces and drops the namespace, tick tables and candle tables.

    Tables are external Parquet tables under the run folder, registered in
    the session catalog.  They go to a new namespace of this run unless an
    explicit ``namespace`` says otherwise.  The stored candles become one
    table per grain and the loaded ticks the tick table; registering them
    replaces entries of these names, not the files behind them.  A raw tick
    table is created, replaced and dropped with its data, but one that was
    there before is left alone.  Returns each table made with its row count
    as the catalog reports it.
    """
    root = run_dir(spark, "table_setup")
    ns = tables.setup_namespace(spark, namespace or os.path.basename(root).replace("-", "_"), os.path.join(root, "warehouse"))
    stored = table(spark, tables_dir, "stored_candles")
    created = []
    for g in CHANGELOG_GRAINS:
        path = tables.candle_table_path(os.path.join(root, "candles"), g)
        tables.write_candle_table(stored.where(F.col("grain") == g), path)
        spark.sql(f"DROP TABLE IF EXISTS `{ns}`.`candle_{g}`")
        spark.sql(f"CREATE TABLE `{ns}`.`candle_{g}` USING parquet LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE `{ns}`.`candle_{g}`")
        created.append(f"candle_{g}")
    tick_path = os.path.join(root, "ticks")
    loaded = table(spark, tables_dir, "loaded_ticks")
    tables.write_tick_table(tables.with_event_date(loaded), tick_path, "overwrite")
    spark.sql(f"DROP TABLE IF EXISTS `{ns}`.`ticks`")
    spark.sql(f"CREATE TABLE `{ns}`.`ticks` USING parquet LOCATION '{tick_path}'")
    spark.sql(f"MSCK REPAIR TABLE `{ns}`.`ticks`")
    created.append("ticks")
    raw = f"`{ns}`.`raw_ticks`"
    if not spark.catalog.tableExists(raw):
        for _ in ("create", "replace"):
            spark.sql(f"CREATE TABLE {raw} ({RAW_TICK_DDL}) USING parquet PARTITIONED BY (event_date, symbol)")
            spark.sql(f"DROP TABLE {raw}")
    counts = [spark.table(f"`{ns}`.`{name}`").groupBy().count().select(
        F.lit(ns).alias("namespace"), F.lit(name).alias("table"), F.col("count").alias("rows")) for name in created]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

