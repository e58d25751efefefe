"""Parquet tables: tick tables, raw tick archives, minute bars and candle tables.

Tables are plain Hive-partitioned Parquet so other engines read them without
this library.  Partition values keep their text exactly (a lower-case symbol
or a source with a trailing space is its own partition), so tables are read
back with an explicit schema instead of inferring partition types.

Upserts rewrite only the partitions they touch: the merged rows of those
partitions are first written to a folder inside the table that readers skip,
then swapped in with dynamic partition overwrite.  A run that stops in
mid-swap leaves that folder behind, and the next upsert finishes the swap
before it reads the table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewright.schemas import CANDLE_COLUMNS, CANDLE_KEY, STORED_CANDLE_SCHEMA, TICK_TABLE_SCHEMA, TICK_COLUMNS

TICK_TABLE_PARTITIONS = ["event_date", "source", "symbol"]
RAW_TICK_TABLE_PARTITIONS = ["event_date", "symbol"]
MINUTE_BAR_PARTITIONS = ["event_date", "source", "symbol"]
CANDLE_TABLE_PARTITIONS = ["window_date"]

TICK_TABLE_COLUMNS = TICK_COLUMNS + ["_kafka_timestamp"]
RAW_TICK_TABLE_COLUMNS = TICK_COLUMNS + ["_kafka_partition", "_kafka_offset"]
MINUTE_BAR_COLUMNS = [
    "source",
    "symbol",
    "date_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "_kafka_timestamp",
]

SWAP_PREFIX = "_swap-"
"""Folders within a table that hold merged partitions until they are in place."""
SWAPPED = "_SWAPPED"

_TICK_FIELDS = {f.name: f.dataType for f in TICK_TABLE_SCHEMA.fields}
_CANDLE_FIELDS = {f.name: f.dataType for f in STORED_CANDLE_SCHEMA.fields}
_EXTRA_FIELDS = {
    "_kafka_timestamp": T.TimestampType(),
    "_kafka_partition": T.IntegerType(),
    "_kafka_offset": T.LongType(),
    "event_date": T.DateType(),
    "window_date": T.DateType(),
    "date_time": T.TimestampType(),
}


def schema_for(columns: list[str]) -> T.StructType:
    """Spark schema of table columns by name."""
    types = {**_TICK_FIELDS, **_CANDLE_FIELDS, **_EXTRA_FIELDS}
    return T.StructType([T.StructField(c, types[c]) for c in columns])


def _data_then_partitions(columns: list[str], partitions: list[str]) -> list[str]:
    return [c for c in columns if c not in partitions] + partitions


def read_table(spark: SparkSession, path: str, columns: list[str], partitions: list[str]) -> DataFrame:
    """A partitioned table read back with exact partition text and types.

    Folder names can't hold empty text, which Spark writes as null; source and
    symbol are never null, so null there was empty.
    """
    schema = schema_for(_data_then_partitions(columns, partitions))
    texts = {c: F.coalesce(c, F.lit("")) for c in partitions if schema[c].dataType == T.StringType()}
    return spark.read.schema(schema).parquet(path).withColumns(texts)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path as it wants it."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _write(df: DataFrame, path: str, partitions: list[str], mode: str, *, only_written: bool = False) -> None:
    """Write Hive-partitioned Parquet.

    Rows are range-partitioned on the partition columns and then a time
    column first, so each task writes a contiguous run of folders (few files
    per folder) and a busy folder, such as the hot symbol's day, is split over
    several tasks instead of landing in one.  With ``only_written`` an
    overwrite replaces only the partitions the rows fall in.
    """
    order = [c for c in ("date_time", "window_start_ts") if c in df.columns][:1]
    writer = df.repartitionByRange(*partitions, *order).write.mode(mode).partitionBy(*partitions)
    if only_written:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, partitions: list[str], mode: str) -> None:
    """Write a Hive-partitioned Parquet table.

    Besides Spark's save modes, ``overwrite_touched`` replaces only the
    partitions that ``df`` has rows in.
    """
    if mode == "overwrite_touched":
        _write(df, path, partitions, "overwrite", only_written=True)
    else:
        _write(df, path, partitions, mode)


def with_event_date(df: DataFrame, time_col: str = "date_time") -> DataFrame:
    return df.withColumn("event_date", F.to_date(time_col))


# Tick tables ---------------------------------------------------------------


def tick_table_rows(ticks: DataFrame) -> DataFrame:
    """Decoded ticks in tick-table shape: eleven tick columns plus arrival time."""
    return with_event_date(ticks.select(*TICK_COLUMNS, F.col("_timestamp").alias("_kafka_timestamp")))


def write_tick_table(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Tick table partitioned by event day, source and symbol."""
    if "event_date" not in rows.columns:
        rows = with_event_date(rows)
    write_partitioned(rows.select(*TICK_TABLE_COLUMNS, "event_date"), path, TICK_TABLE_PARTITIONS, mode)


def read_tick_table(spark: SparkSession, path: str) -> DataFrame:
    df = read_table(spark, path, TICK_TABLE_COLUMNS + ["event_date"], TICK_TABLE_PARTITIONS)
    return df.select(*TICK_TABLE_COLUMNS, "event_date")


def raw_tick_table_rows(ticks: DataFrame) -> DataFrame:
    """Decoded ticks in raw-archive shape: eleven tick columns plus topic position."""
    return with_event_date(
        ticks.select(
            *TICK_COLUMNS,
            F.col("_partition").alias("_kafka_partition"),
            F.col("_offset").alias("_kafka_offset"),
        )
    )


def write_raw_tick_table(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Raw tick table partitioned by event day and symbol."""
    if "event_date" not in rows.columns:
        rows = with_event_date(rows)
    write_partitioned(rows.select(*RAW_TICK_TABLE_COLUMNS, "event_date"), path, RAW_TICK_TABLE_PARTITIONS, mode)


def read_raw_tick_table(spark: SparkSession, path: str) -> DataFrame:
    df = read_table(spark, path, RAW_TICK_TABLE_COLUMNS + ["event_date"], RAW_TICK_TABLE_PARTITIONS)
    return df.select(*RAW_TICK_TABLE_COLUMNS, "event_date")


# Minute bars ----------------------------------------------------------------


def write_minute_bars(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Minute candle table partitioned by day, source and symbol."""
    rows = with_event_date(rows.select(*MINUTE_BAR_COLUMNS))
    write_partitioned(rows, path, MINUTE_BAR_PARTITIONS, mode)


def read_minute_bars(spark: SparkSession, path: str) -> DataFrame:
    df = read_table(spark, path, MINUTE_BAR_COLUMNS + ["event_date"], MINUTE_BAR_PARTITIONS)
    return df.select(*MINUTE_BAR_COLUMNS, "event_date")


# Candle tables ----------------------------------------------------------------


def candle_table_path(root: str, grain: str) -> str:
    """One candle table per grain under ``root``."""
    return os.path.join(root, f"candles_{grain}")


def write_candle_table(candles: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Candle table partitioned by the UTC day of the window start."""
    rows = candles.select(*CANDLE_COLUMNS).withColumn("window_date", F.to_date("window_start_ts"))
    write_partitioned(rows, path, CANDLE_TABLE_PARTITIONS, mode)


def read_candle_table(spark: SparkSession, path: str, grain: str | None = None) -> DataFrame:
    df = read_table(spark, path, CANDLE_COLUMNS + ["window_date"], CANDLE_TABLE_PARTITIONS)
    df = df.select(*CANDLE_COLUMNS)
    return df.withColumn("grain", F.lit(grain)) if grain is not None else df


def finish_swaps(spark: SparkSession, path: str, partitions: list[str]) -> None:
    """Swap in the partitions that an interrupted upsert had staged as a whole.

    Call it before reading a table to decide what to merge: partitions may be
    missing until then.  Replacing the whole table removes staged folders too.
    """
    if not table_exists(spark, path):
        return
    fs, hpath = _file_system(spark, path)
    for folder in sorted(f.getPath().toString() for f in fs.listStatus(hpath) if f.getPath().getName().startswith(SWAP_PREFIX)):
        if table_exists(spark, f"{folder}/_SUCCESS") and not table_exists(spark, f"{folder}/{SWAPPED}"):
            write_partitioned(spark.read.parquet(folder), path, partitions, "overwrite_touched")
            fs.create(_file_system(spark, f"{folder}/{SWAPPED}")[1]).close()


def upsert_partitions(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: list[str],
    partitions: list[str],
    staging: str,
    reader,
    writer,
    replace=None,
) -> None:
    """Upsert ``updates`` into a partitioned table, rewriting only touched partitions.

    ``updates`` must already carry the partition columns.  The updates and
    then the touched partitions' merged rows are staged as plain Parquet
    (cutting the lineage back to the table), and the merged rows are swapped
    in with dynamic partition overwrite.  ``replace(target, updates)`` gives
    the merged rows; by default an update replaces the row with its key.
    Running it again with the same updates changes nothing, also after a run
    that stopped half way.  One run at a time may write a table.
    """
    finish_swaps(spark, path, partitions)
    staged_updates = os.path.join(staging, "updates")
    updates.write.mode("overwrite").parquet(staged_updates)
    updates = spark.read.parquet(staged_updates)
    if not table_exists(spark, path):
        merged = updates  # staged like any upsert, so a first load that stops half way is finished, not taken for a table
    else:
        # The days touched are few and become literals, so the scan skips all other days.
        days = [r[0] for r in updates.select(partitions[0]).distinct().collect()]
        target = reader(spark, path).where(F.col(partitions[0]).isin(days))
        touched = updates.select(*partitions).distinct()
        in_touched = target.join(touched, partitions, "left_semi")
        if replace is None:
            kept = in_touched.join(updates.select(*key).distinct(), key, "left_anti")
            merged = kept.unionByName(updates.select(*target.columns))
        else:
            merged = replace(in_touched, updates)
    staged = f"{path.rstrip('/')}/{SWAP_PREFIX}{uuid.uuid4().hex}"
    merged.write.parquet(staged)
    writer(spark.read.parquet(staged), path, "overwrite_touched")
    fs, hpath = _file_system(spark, staged)
    fs.delete(hpath, True)


def upsert_candle_table(spark: SparkSession, path: str, updates: DataFrame, staging: str) -> None:
    """Upsert candles on (source, symbol, window_start_ts) into a grain's table."""
    rows = updates.select(*CANDLE_COLUMNS).withColumn("window_date", F.to_date("window_start_ts"))

    def reader(s, p):
        return read_table(s, p, CANDLE_COLUMNS + ["window_date"], CANDLE_TABLE_PARTITIONS)

    def writer(df, p, mode):
        write_partitioned(df, p, CANDLE_TABLE_PARTITIONS, mode)

    upsert_partitions(spark, path, rows, CANDLE_KEY, CANDLE_TABLE_PARTITIONS, staging, reader, writer)


def setup_namespace(spark: SparkSession, namespace: str | None, location: str | None = None) -> str:
    """Create the namespace (database) if missing; return the one in use."""
    ns = namespace or spark.catalog.currentDatabase()
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`{loc}")
    return ns


def drop_namespace(spark: SparkSession, namespace: str, *, with_tables: bool = False) -> None:
    """Drop a namespace; one that still holds tables only if ``with_tables`` says so."""
    spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` {'CASCADE' if with_tables else 'RESTRICT'}")
