"""Publishers: typed rows back to wire-format topic messages.

``tick_messages`` and ``candle_messages`` build the message columns; the
``write_*`` functions send them to a broker through Spark's Kafka sink when
given ``kafka_options``, or append them to a Parquet file sink otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewright.functions.timestamps import format_wire_timestamp
from candlewright.sources.topics import CANDLE_TOPIC_PREFIX, TICK_TOPIC


def tick_payload(df: DataFrame) -> F.Column:
    """A tick as keyless wire JSON; null fields are left out."""
    return F.to_json(
        F.struct(
            F.col("source").alias("source"),
            F.col("symbol").alias("symbol"),
            F.col("ask").alias("ask"),
            F.col("bid").alias("bid"),
            F.col("mid").alias("mid"),
            F.col("ask_markup").alias("askMarkup"),
            F.col("bid_markup").alias("bidMarkup"),
            F.col("is_tradable").alias("isTradable"),
            F.col("number").alias("number"),
            format_wire_timestamp(F.col("date_time")).alias("dateTime"),
            format_wire_timestamp(F.col("receive_date_time")).alias("receiveDateTime"),
        )
    )


def tick_messages(ticks: DataFrame) -> DataFrame:
    """One keyless message per tick, keeping its archive position to identify it."""
    return ticks.select(
        "_kafka_partition",
        "_kafka_offset",
        F.lit(None).cast("binary").alias("key"),
        tick_payload(ticks).alias("value"),
    )


def candle_key(source: F.Column, symbol: F.Column) -> F.Column:
    """The changelog message key: ``{"SOURCE":...,"SYMBOL":...}``."""
    return F.to_json(F.struct(source.alias("SOURCE"), symbol.alias("SYMBOL")))


def candle_payload() -> F.Column:
    return F.to_json(
        F.struct(
            F.col("source").alias("SRC"),
            F.col("symbol").alias("SMB"),
            format_wire_timestamp(F.col("window_start_ts")).alias("WINDOW_START_TS"),
            format_wire_timestamp(F.col("window_end_ts")).alias("WINDOW_END_TS"),
            F.col("open").alias("OPEN"),
            F.col("high").alias("HIGH"),
            F.col("low").alias("LOW"),
            F.col("close").alias("CLOSE"),
            F.col("volume").alias("VOLUME"),
        )
    )


def candle_messages(candles: DataFrame, grain: str | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One keyed changelog message per candle, on topic ``bars_<grain>``.

    ``carry`` names extra columns to pass through next to the message.
    """
    g = F.lit(grain) if grain is not None else F.col("grain")
    return candles.select(
        F.concat(F.lit(CANDLE_TOPIC_PREFIX), g).alias("topic"),
        candle_key(F.col("source"), F.col("symbol")).alias("key"),
        candle_payload().alias("value"),
        "source",
        "symbol",
        "window_start_ts",
        *carry,
    )


def write_messages(
    messages: DataFrame,
    path: str | None = None,
    *,
    kafka_options: dict[str, str] | None = None,
    topic: str | None = None,
) -> None:
    """Send messages (``key``, ``value``, optional ``topic``) to a broker or a file sink.

    The file sink writes Parquet partitioned by topic, one folder per topic.
    """
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if "topic" in messages.columns:
        cols.append(F.col("topic"))
    elif topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    else:
        cols.append(F.lit(TICK_TOPIC).alias("topic"))
    out = messages.select(*cols)
    if kafka_options is not None:
        out.write.format("kafka").options(**kafka_options).save()
        return
    if path is None:
        raise ValueError("write_messages needs a path or kafka_options")
    out.write.mode("append").partitionBy("topic").parquet(path)
