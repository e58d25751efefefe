"""Publishing: tick and candle messages decode back to the rows they came from."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from candlewright.plans import decode_jobs
from candlewright.schemas import MESSAGE_SCHEMA, TICK_COLUMNS
from candlewright.sources.topics import decode_candles, decode_ticks
from tests.conftest import data_dir, spark_rows, assert_same_rows


def test_tick_messages_round_trip(spark):
    d = data_dir("odd")
    out = decode_jobs.tick_publish(spark, d)
    assert out.where("key IS NOT NULL").count() == 0
    as_topic = out.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("ticks").alias("topic"),
        F.col("_kafka_partition").alias("partition"), F.col("_kafka_offset").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = decode_ticks(as_topic).select(*TICK_COLUMNS, F.col("_partition").alias("_kafka_partition"),
                                         F.col("_offset").alias("_kafka_offset"))
    archived = spark.read.parquet(d + "/archived_ticks.parquet").distinct()
    assert_same_rows(spark_rows(back), spark_rows(archived.select(*back.columns)), "tick round trip")


def test_candle_messages_round_trip(spark):
    d = data_dir("odd")
    out = decode_jobs.candle_publish(spark, d)
    sample = out.first()
    assert json.loads(sample["key"]) == {"SOURCE": sample["source"], "SYMBOL": sample["symbol"]}
    assert sample["key"] == '{"SOURCE":"%s","SYMBOL":"%s"}' % (sample["source"], sample["symbol"])
    as_topic = out.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    ).select(*MESSAGE_SCHEMA.fieldNames())
    cols = ["grain", "source", "symbol", "window_start_ts", "window_end_ts", "open", "high", "low", "close", "volume"]
    back = decode_candles(as_topic).select(*cols)
    stored = spark.read.parquet(d + "/stored_candles.parquet").select(*cols)
    assert_same_rows(spark_rows(back), spark_rows(stored), "candle round trip")


def test_tick_table_keeps_partition_text_exactly(spark):
    d = data_dir("odd")
    out = decode_jobs.tick_table_write(spark, d)
    decoded = decode_jobs.tick_decode(spark, d)
    assert out.count() == decoded.count()
    want = {(r[0], r[1]) for r in decoded.select("source", "symbol").distinct().collect()}
    got = {(r[0], r[1]) for r in out.select("source", "symbol").distinct().collect()}
    assert got == want
