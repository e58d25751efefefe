"""Streams for watching the feed: following candle updates, previews, late-tick reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewright.functions.timestamps import hour_minute_label
from candlewright.schemas import DECODED_CANDLE_COLUMNS, DECODED_TICK_COLUMNS
from candlewright.sources.topics import decode_candles, decode_ticks


def follow_candles(messages: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Decoded candle updates with ``HH:mm`` labels for the window bounds.

    ``dedupe`` remembers every topic position, for file copies that repeat
    messages; a broker does not, so pass False there.
    """
    log = decode_candles(messages, dedupe=False)
    if dedupe:
        log = log.dropDuplicates(["grain", "_partition", "_offset"])
    return log.select(
        *DECODED_CANDLE_COLUMNS,
        hour_minute_label(F.col("window_start_ts")).alias("start_label"),
        hour_minute_label(F.col("window_end_ts")).alias("end_label"),
    )


def preview_ticks(messages: DataFrame, n: int) -> DataFrame:
    """The first ``n`` decoded ticks the stream delivers, each message once."""
    return decode_ticks(messages, DECODED_TICK_COLUMNS, dedupe=False).dropDuplicates(["_partition", "_offset"]).limit(n)


def start_file_query(df: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to an exactly-once Parquet file sink."""
    return (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def progress_rows(query: StreamingQuery) -> list[tuple]:
    """One row per micro-batch from the query's progress reports.

    (batch_id, input rows, watermark after the batch, late ticks dropped by
    the watermark, candles whose state changed, candles evicted).
    """
    rows = []
    for p in query.recentProgress:
        ops = p.get("stateOperators") or []
        agg = ops[-1] if ops else {}
        rows.append(
            (
                int(p["batchId"]),
                int(p.get("numInputRows") or 0),
                (p.get("eventTime") or {}).get("watermark"),
                int(sum(o.get("numRowsDroppedByWatermark") or 0 for o in ops)),
                int(agg.get("numRowsUpdated") or 0),
                int(agg.get("numRowsRemoved") or 0),
            )
        )
    return rows
