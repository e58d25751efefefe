"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewright.session import table_path, use_utc
from candlewright.sources.topics import decode_candles, decode_ticks, scan_topic


def tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_topic(spark, table_path(tables_dir, "tick_messages"))


def candle_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_topic(spark, table_path(tables_dir, "candle_messages"))


def ticks(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded ticks, one row per distinct valid message."""
    return decode_ticks(tick_messages(spark, tables_dir), columns)


def changelog(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, grains=None) -> DataFrame:
    """Decoded candle versions, one row per distinct valid message."""
    return decode_candles(candle_messages(spark, tables_dir), columns, grains=grains)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
