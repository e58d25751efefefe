"""A price board kept current by the tick stream.

The stream's memory is one summary per series and event time, for the 24 hours
before the series' newest tick.  Older ticks can never come back into that span,
however late they arrive, so they are forgotten; and a busy series costs no more
than its distinct event times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewright.functions.ordering import arrival_key
from candlewright.sources import tables
from candlewright.streaming.candles import stream_ticks

BOARD_INPUT = ["source", "symbol", "bid", "ask", "mid", "date_time", "_timestamp", "_partition", "_offset"]
SERIES = ["source", "symbol"]
SPAN = "INTERVAL 24 HOURS"


def tick_summaries(ticks: DataFrame) -> DataFrame:
    """One summary per series and event time; summaries of parts of the ticks merge into that of all."""
    arrival = arrival_key(F.col("_timestamp"), F.col("_partition"), F.col("_offset"))
    priced = F.when(F.col("mid").isNotNull(), arrival)
    return merge_summaries(
        ticks.select(
            *SERIES, "date_time", F.lit(1).cast("long").alias("ticks"),
            F.col("mid").alias("high"), F.col("mid").alias("low"),
            priced.alias("first_key"), F.col("mid").alias("first_mid"),
            priced.alias("last_key"), F.col("mid").alias("last_mid"),
            arrival.alias("quote_key"), "bid", "ask", "mid",
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*SERIES, "date_time").agg(
        F.sum("ticks").alias("ticks"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.min("first_key").alias("first_key"),
        F.min_by("first_mid", "first_key").alias("first_mid"),
        F.max("last_key").alias("last_key"),
        F.max_by("last_mid", "last_key").alias("last_mid"),
        F.max("quote_key").alias("quote_key"),
        *[F.max_by(c, "quote_key").alias(c) for c in ("bid", "ask", "mid")],
    )


def recent(summaries: DataFrame) -> DataFrame:
    """The summaries of each series' last 24 hours."""
    newest = summaries.groupBy(*SERIES).agg(F.max("date_time").alias("_newest"))
    return summaries.join(newest, SERIES).where(F.col("date_time") > F.col("_newest") - F.expr(SPAN)).drop("_newest")


def quote_board(summaries: DataFrame) -> DataFrame:
    """One row per series: its newest quote, and ticks, high, low and change over the summaries' span."""
    priced = F.when(F.col("first_mid").isNotNull(), F.col("date_time"))
    first, last = F.min_by("first_mid", priced), F.max_by("last_mid", priced)
    return summaries.groupBy(*SERIES).agg(
        F.max("date_time").alias("last_tick"),
        *[F.max_by(c, "date_time").alias(c) for c in ("bid", "ask", "mid")],
        F.sum("ticks").alias("ticks_24h"),
        F.max("high").alias("high_24h"),
        F.min("low").alias("low_24h"),
        F.when(first != 0, (last - first) / first * 100).alias("change_pct"),
    )


def board_batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that brings the board up to date with a micro-batch of ticks.

    Summaries and board have two slots each, written in turn.  A batch reads the
    slot of the one before it, so running it again after a failure gives the same
    board, and readers always find a finished one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, slot = batch.sparkSession, batch_id % 2
        arrived = f"{folder}/arrived"
        tick_summaries(batch).write.mode("overwrite").parquet(arrived)
        summaries = spark.read.parquet(arrived)
        if batch_id > 0:
            summaries = merge_summaries(summaries.unionByName(spark.read.parquet(f"{folder}/summaries/{1 - slot}")))
        recent(summaries).write.mode("overwrite").parquet(f"{folder}/summaries/{slot}")
        board = quote_board(spark.read.parquet(f"{folder}/summaries/{slot}"))
        board.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{folder}/board/{slot}")

    return write


def read_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board after the last finished micro-batch."""
    slots = [f"{folder}/board/{slot}" for slot in (0, 1) if tables.table_exists(spark, f"{folder}/board/{slot}/_SUCCESS")]
    boards = spark.read.parquet(*slots)
    newest = boards.agg(F.max("batch_id")).first()[0]
    return boards.where(F.col("batch_id").eqNullSafe(newest)).drop("batch_id")


def start_board_query(
    messages: DataFrame, folder: str, checkpoint: str, *, trigger: dict | None = None, dedupe: bool = True
) -> StreamingQuery:
    """Keep the board in ``folder`` current; every tick counts, however late.

    ``dedupe`` remembers every topic position, for file copies that repeat
    messages; a broker does not, so pass False there.
    """
    return (
        stream_ticks(messages, None, BOARD_INPUT, dedupe=dedupe)
        .writeStream.foreachBatch(board_batch_writer(folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
