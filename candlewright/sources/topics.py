"""Topic scans and payload decoders.

A topic is read either from a broker (``format("kafka")``) or from a Parquet
copy with the same envelope columns (``key, value, topic, partition, offset,
timestamp, timestampType``).  Decoders are plain column transforms, so they
serve batch and streaming DataFrames alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewright.functions.timestamps import parse_wire_timestamp
from candlewright.schemas import (
    CANDLE_WIRE_FIELDS,
    CANDLE_WIRE_SCHEMA,
    CORRUPT_FIELD,
    DECODED_CANDLE_COLUMNS,
    DECODED_TICK_COLUMNS,
    MESSAGE_SCHEMA,
    TICK_WIRE_FIELDS,
    TICK_WIRE_SCHEMA,
)

TICK_TOPIC = "ticks"
CANDLE_TOPIC_PREFIX = "bars_"
TICK_TEXT_FIELDS = ("source", "symbol", "dateTime", "receiveDateTime")
CANDLE_TEXT_FIELDS = ("SRC", "SMB", "WINDOW_START_TS", "WINDOW_END_TS")

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_OBJECT_START = r"^\s*\{"
_FLAT_OBJECT = r"^\s*\{[^{}]*\}\s*$"


def scan_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Bounded scan of a topic's retained messages, with their envelope.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, SASL
    settings, ...) the broker is read through Spark's Kafka source, from the
    earliest to the latest offsets.  Otherwise ``path`` is a Parquet copy of
    the topic.

    Decoding JSON is the expensive step, so it must run in parallel.  When the
    scan yields fewer splits than ``min_partitions`` (default: the session's
    parallelism) -- a small copy stored as one row group, say -- the raw
    messages are first spread round-robin, as the Kafka source's
    ``minPartitions`` does.  A large input already has enough splits and is
    not shuffled.
    """
    want = min_partitions or spark.sparkContext.defaultParallelism
    if kafka_options is not None:
        opts = {
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
            "minPartitions": str(want),
            **kafka_options,
        }
        return spark.read.format("kafka").options(**opts).load().select(*MESSAGE_SCHEMA.fieldNames())
    if path is None:
        raise ValueError("scan_topic needs a path or kafka_options")
    df = spark.read.parquet(path).select(*MESSAGE_SCHEMA.fieldNames())
    if df.rdd.getNumPartitions() < want:
        df = df.repartition(want)
    return df


def _payload(value: Column, schema: T.StructType, text_fields: tuple[str, ...]) -> Column:
    """The parsed payload; text fields come as variants, which still tell a number from a text."""
    types = [T.StructField(f.name, T.VariantType() if f.name in text_fields else f.dataType) for f in schema.fields]
    return F.from_json(value.cast("string"), T.StructType(types), _JSON_OPTIONS)


def _text(field: Column) -> Column:
    return F.try_variant_get(field, "$", "string")


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    A plain ``where`` would be pushed below the projection that parses the
    JSON payload and parse it again for every field the condition reads.
    Generating zero or one row per input row keeps the parse to once per row.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def _malformed(value: Column, parsed: Column, text_fields: tuple[str, ...]) -> Column:
    """Whether a payload is anything but one UTF-8 JSON object whose known fields have the right types.

    ``from_json`` reads the first of several values and ignores the rest.  A
    payload whose only braces are its first and last character can't have a
    rest; any other is parsed once more, as the only element of an array.
    """
    text = value.cast("string")
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    more = whole.isNull() | F.try_variant_get(whole, "$[1]", "variant").isNotNull()
    not_text = [~F.coalesce(F.schema_of_variant(parsed[name]), F.lit("VOID")).isin("STRING", "VOID") for name in text_fields]
    return reduce(
        Column.__or__,
        [
            ~F.is_valid_utf8(text),
            ~text.rlike(_OBJECT_START),
            parsed[CORRUPT_FIELD].isNotNull(),
            F.when(text.rlike(_FLAT_OBJECT), False).otherwise(more),
            *not_text,
        ],
    )


def parse_ticks(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message row with its decoded tick columns and a ``reason``.

    ``reason`` is null for a valid tick, else the first rule it breaks:
    ``null_value``, ``malformed`` (not a JSON object, truncated, or a known
    field of the wrong JSON type such as a quoted number), ``no_series``
    (source or symbol absent or null) or ``no_event_time`` (dateTime absent,
    null or not exactly ``yyyy-MM-dd'T'HH:mm:ss.SSS``).  Field names are
    case-sensitive and unknown fields are ignored.  Text is kept exactly.
    ``keep`` names further columns of the messages to pass through.
    """
    parsed = messages.withColumn("_j", _payload(F.col("value"), TICK_WIRE_SCHEMA, TICK_TEXT_FIELDS))
    j = F.col("_j")
    cols = []
    for wire, name, _ in TICK_WIRE_FIELDS:
        c = _text(j[wire]) if wire in TICK_TEXT_FIELDS else j[wire]
        if name in ("date_time", "receive_date_time"):
            c = parse_wire_timestamp(c)
        cols.append(c.alias(name))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(_malformed(F.col("value"), j, TICK_TEXT_FIELDS), F.lit("malformed"))
        .when(_text(j["source"]).isNull() | _text(j["symbol"]).isNull(), F.lit("no_series"))
        .when(parse_wire_timestamp(_text(j["dateTime"])).isNull(), F.lit("no_event_time"))
    )
    return parsed.select(
        *cols,
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.col("timestamp").alias("_timestamp"),
        F.col("topic"),
        F.col("value"),
        reason.alias("reason"),
        *keep,
    )


def decode_ticks(
    messages: DataFrame,
    columns: list[str] | None = None,
    *,
    dedupe: bool = True,
) -> DataFrame:
    """Valid ticks of the ``ticks`` topic, one row per distinct message.

    ``columns`` narrows the output early so that the de-duplicating shuffle
    carries only what the caller needs.  Repeated rows of one message are
    exact copies, so a hash ``distinct`` over the kept columns plus the topic
    position is the same as keeping one row per (partition, offset) and, unlike
    ``dropDuplicates``, keeps a hash aggregate with a map-side partial step.
    """
    wanted = list(columns or DECODED_TICK_COLUMNS)
    extra = [c for c in ("_partition", "_offset") if c not in wanted]
    parsed = parse_ticks(messages.where(F.col("topic") == TICK_TOPIC))
    rows = keep_rows(parsed, F.col("reason").isNull(), [*wanted, *extra])
    if dedupe:
        rows = rows.distinct()
    return rows.select(*wanted)


def quarantine_ticks(messages: DataFrame) -> DataFrame:
    """Tick messages that cannot be decoded, one row per distinct message.

    ``raw`` is the payload as UTF-8 text (null for a null payload) and
    ``reason`` the first rule it breaks (see :func:`parse_ticks`).
    """
    parsed = parse_ticks(messages.where(F.col("topic") == TICK_TOPIC)).withColumn(
        "raw", F.col("value").cast("string")
    )
    cols = ["_partition", "_offset", "_timestamp", "raw", "reason"]
    return keep_rows(parsed, F.col("reason").isNotNull(), cols).distinct()


def parse_candles(messages: DataFrame) -> DataFrame:
    """Every changelog message row with its decoded candle and a ``valid`` flag.

    ``grain`` is the topic name after ``bars_``.  A version is valid when the
    payload is a JSON object with non-null text ``SRC`` and ``SMB``, both
    window bounds in exactly ``yyyy-MM-dd'T'HH:mm:ss.SSS`` and no field of the
    wrong JSON type.  Tombstones (null payloads) and truncated JSON are invalid.
    """
    parsed = messages.withColumn("_j", _payload(F.col("value"), CANDLE_WIRE_SCHEMA, CANDLE_TEXT_FIELDS))
    j = F.col("_j")
    cols = []
    for wire, name, _ in CANDLE_WIRE_FIELDS:
        c = _text(j[wire]) if wire in CANDLE_TEXT_FIELDS else j[wire]
        if name in ("window_start_ts", "window_end_ts"):
            c = parse_wire_timestamp(c)
        cols.append(c.alias(name))
    valid = (
        F.col("value").isNotNull()
        & ~_malformed(F.col("value"), j, CANDLE_TEXT_FIELDS)
        & _text(j["SRC"]).isNotNull()
        & _text(j["SMB"]).isNotNull()
        & parse_wire_timestamp(_text(j["WINDOW_START_TS"])).isNotNull()
        & parse_wire_timestamp(_text(j["WINDOW_END_TS"])).isNotNull()
    )
    return parsed.select(
        F.regexp_extract("topic", r"^bars_(.*)$", 1).alias("grain"),
        F.col("key").cast("string").alias("kafka_key"),
        *cols,
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.col("timestamp").alias("_timestamp"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.col("topic"),
    )


def decode_candles(
    messages: DataFrame,
    columns: list[str] | None = None,
    *,
    grains: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Valid candle versions of the ``bars_<grain>`` topics, one per distinct message."""
    wanted = list(columns or DECODED_CANDLE_COLUMNS)
    extra = [c for c in ("grain", "_partition", "_offset") if c not in wanted]
    src = messages.where(F.col("topic").startswith(CANDLE_TOPIC_PREFIX))
    if grains is not None:
        src = src.where(F.col("topic").isin([CANDLE_TOPIC_PREFIX + g for g in grains]))
    rows = keep_rows(parse_candles(src), F.col("valid"), [*wanted, *extra])
    if dedupe:
        rows = rows.distinct()
    return rows.select(*wanted)
