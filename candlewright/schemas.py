"""Row shapes: the message envelope, the wire payloads and the decoded rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The envelope of a topic message, as Spark's Kafka source returns it.  File
# copies of a topic use the same columns so one decoder serves both.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CORRUPT_FIELD = "_corrupt_record"

# Wire fields of a tick payload and the column each becomes.
TICK_WIRE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("source", "source", T.StringType()),
    ("symbol", "symbol", T.StringType()),
    ("ask", "ask", T.DoubleType()),
    ("bid", "bid", T.DoubleType()),
    ("mid", "mid", T.DoubleType()),
    ("askMarkup", "ask_markup", T.DoubleType()),
    ("bidMarkup", "bid_markup", T.DoubleType()),
    ("isTradable", "is_tradable", T.BooleanType()),
    ("number", "number", T.LongType()),
    ("dateTime", "date_time", T.StringType()),
    ("receiveDateTime", "receive_date_time", T.StringType()),
]

TICK_WIRE_SCHEMA = T.StructType(
    [T.StructField(w, t) for w, _, t in TICK_WIRE_FIELDS] + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

# Wire fields of a candle changelog payload and the column each becomes.
CANDLE_WIRE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("SRC", "source", T.StringType()),
    ("SMB", "symbol", T.StringType()),
    ("WINDOW_START_TS", "window_start_ts", T.StringType()),
    ("WINDOW_END_TS", "window_end_ts", T.StringType()),
    ("OPEN", "open", T.DoubleType()),
    ("HIGH", "high", T.DoubleType()),
    ("LOW", "low", T.DoubleType()),
    ("CLOSE", "close", T.DoubleType()),
    ("VOLUME", "volume", T.LongType()),
]

CANDLE_WIRE_SCHEMA = T.StructType(
    [T.StructField(w, t) for w, _, t in CANDLE_WIRE_FIELDS] + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

# The eleven typed tick columns.
TICK_COLUMNS = [
    "source",
    "symbol",
    "ask",
    "bid",
    "mid",
    "ask_markup",
    "bid_markup",
    "is_tradable",
    "number",
    "date_time",
    "receive_date_time",
]

# Decoded ticks keep their topic position and broker arrival time.
POSITION_COLUMNS = ["_partition", "_offset", "_timestamp"]
DECODED_TICK_COLUMNS = TICK_COLUMNS + POSITION_COLUMNS

# A candle row, as every candle table stores it.
CANDLE_COLUMNS = [
    "window_start_ts",
    "window_end_ts",
    "source",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "volume",
]

CANDLE_KEY = ["source", "symbol", "window_start_ts"]
SERIES_KEY = ["source", "symbol"]

DECODED_CANDLE_COLUMNS = [
    "grain",
    "kafka_key",
    "source",
    "symbol",
    "window_start_ts",
    "window_end_ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "_partition",
    "_offset",
    "_timestamp",
]

STORED_CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("window_start_ts", T.TimestampType()),
        T.StructField("window_end_ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("grain", T.StringType()),
    ]
)

TICK_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("mid", T.DoubleType()),
        T.StructField("ask_markup", T.DoubleType()),
        T.StructField("bid_markup", T.DoubleType()),
        T.StructField("is_tradable", T.BooleanType()),
        T.StructField("number", T.LongType()),
        T.StructField("date_time", T.TimestampType()),
        T.StructField("receive_date_time", T.TimestampType()),
    ]
)
