"""Streams that keep tables current: candle-table refresh and the raw tick archive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewright.functions.ordering import version_key
from candlewright.grains import CHANGELOG_GRAINS
from candlewright.operators.changelog import VERSION_KEY, VERSION_VALUES
from candlewright.schemas import CANDLE_COLUMNS, CANDLE_KEY
from candlewright.sources import tables
from candlewright.sources.topics import decode_candles, decode_ticks
from candlewright.operators.loads import after_archive_marks, archive_marks

LEDGER_COLUMNS = ["source", "symbol", "window_start_ts", "window_date", "_version"]


def newest_with_version(changelog: DataFrame) -> DataFrame:
    """Newest version per candle with its packed version key (``_version``)."""
    k = version_key(F.col("_timestamp"), F.col("_offset"), F.col("_partition"))
    return changelog.withColumn("_vk", k).groupBy(*VERSION_KEY).agg(
        *[F.max_by(c, "_vk").alias(c) for c in VERSION_VALUES], F.max("_vk").alias("_version")
    )


def refresh_batch_writer(spark: SparkSession, root: str, staging_root: str, grains=CHANGELOG_GRAINS):
    """``foreachBatch`` function merging a changelog micro-batch into the candle tables.

    Per candle the batch's newest version is applied only when it is newer
    than the version an earlier batch applied, which a small per-grain ledger
    of applied version keys remembers.  Stored rows never touched by the
    stream have no ledger entry, so any changelog version replaces them.  A
    replayed batch finds its versions already applied and changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = newest_with_version(batch)
        staged = os.path.join(staging_root, f"batch_{batch_id}", "newest")
        newest.write.mode("overwrite").parquet(staged)
        newest = spark.read.parquet(staged)
        for g in grains:
            ledger_path = os.path.join(root, "_versions", g)
            updates = newest.where(F.col("grain") == g).withColumn("window_date", F.to_date("window_start_ts"))
            if tables.table_exists(spark, ledger_path):
                seen = spark.read.parquet(ledger_path).select(*CANDLE_KEY, F.col("_version").alias("_seen"))
                updates = updates.join(seen, CANDLE_KEY, "left").where(
                    F.col("_seen").isNull() | (F.col("_version") > F.col("_seen"))
                )
            stage = os.path.join(staging_root, f"batch_{batch_id}", g)
            updates.write.mode("overwrite").parquet(os.path.join(stage, "applied"))
            applied = spark.read.parquet(os.path.join(stage, "applied"))
            if applied.limit(1).count() == 0:
                continue
            tables.upsert_candle_table(spark, tables.candle_table_path(root, g), applied.select(*CANDLE_COLUMNS), stage)
            tables.upsert_partitions(
                spark,
                ledger_path,
                applied.select(*LEDGER_COLUMNS),
                CANDLE_KEY,
                ["window_date"],
                os.path.join(stage, "ledger"),
                lambda s, p: s.read.parquet(p).select(*LEDGER_COLUMNS),
                lambda df, p, mode: tables.write_partitioned(df.select(*LEDGER_COLUMNS), p, ["window_date"], mode),
            )

    return write


def start_refresh_query(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge changelog micro-batches into the candle tables under ``root``.

    ``trigger`` defaults to running until caught up; pass
    ``{"processingTime": "5 minutes"}`` for the continuous schedule.  The
    checkpoint lets only one run own the tables and resumes after a stop.
    """
    log = decode_candles(messages, grains=list(CHANGELOG_GRAINS), dedupe=False)
    return (
        log.writeStream.foreachBatch(refresh_batch_writer(spark, root, os.path.join(root, "_staging")))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_marks(spark: SparkSession, archive: DataFrame, checkpoint: str) -> DataFrame:
    """The archive's per-partition offsets when the stream first started.

    Computed once and stored beside the checkpoint, so a restart filters the
    stream exactly as the first start did.
    """
    path = os.path.join(checkpoint, "_start_marks")
    if not tables.table_exists(spark, path):
        archive_marks(archive).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def archive_batch_writer(folder: str):
    """``foreachBatch`` function appending ticks to a raw tick table, each topic position once.

    Rows already in the table, from a batch that is run again or a message that
    the topic copy repeats, are left out; only rows from the batch's lowest
    offset on are read for that.
    """
    position = ["_kafka_partition", "_kafka_offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = tables.raw_tick_table_rows(batch).dropDuplicates(position)
        lowest = rows.agg(F.min("_kafka_offset")).first()[0]
        if lowest is None:
            return
        if tables.table_exists(batch.sparkSession, folder):
            there = tables.read_raw_tick_table(batch.sparkSession, folder).where(F.col("_kafka_offset") >= lowest)
            rows = rows.join(there.select(*position), position, "left_anti")
        tables.write_raw_tick_table(rows, folder, "append")

    return write


def start_archive_query(
    spark: SparkSession,
    messages: DataFrame,
    marks: DataFrame,
    folder: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every decodable tick after the start marks to the raw tick table in ``folder``.

    No tick is too late: a partition may lag behind the others by any time.
    """
    new = after_archive_marks(decode_ticks(messages, dedupe=False), marks)
    return (
        new.writeStream.foreachBatch(archive_batch_writer(folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
