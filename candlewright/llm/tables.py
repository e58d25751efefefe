"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.words import slices
from candlewright.session import run_dir, table_path

FILTER_BITS = 1 << 27
"""Size of a filter of hashes, whatever the number of rows it stands for."""


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` of a folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and go on from there.

    Later steps neither repeat the work before it nor depend on the executors
    that did it.
    """
    return _write(df, run_dir(df.sparkSession, name))


@contextmanager
def kept(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``keep`` for a table that only the steps within a ``with`` block need; its folder is removed after them.

    Whatever outlives the block must have been written, not merely planned, within it.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    try:
        yield _write(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(docs: DataFrame) -> DataFrame:
    """Only doc_id and text, whatever else the table holds; null text is empty."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def map_rows(docs: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Rows of a table with a text column after ``change``, which drops or alters rows of a batch.  Nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield change(batch)

    return docs.mapInArrow(run, docs.schema)


def hash_filter(rows: DataFrame, column: str) -> Broadcast[np.ndarray]:
    """A bit for every 64-bit hash in a column, on all executors: of fixed size, so some other hashes share a bit."""
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = rows.groupBy(F.floor(bit / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits"))
    found = words.toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return rows.sparkSession.sparkContext.broadcast(out.view(np.uint64))


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    return (bits[(hashes & np.uint64(FILTER_BITS - 1)) >> np.uint64(6)] >> (hashes & np.uint64(63))) & np.uint64(1) > 0


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents whose doc_id is among ``ids``, with few others, and the rest; without a shuffle.

    ``docs`` has a column text.  ``ids`` may be too many to send around, so a
    filter of fixed size goes instead.
    """
    bits = hash_filter(ids.select(F.xxhash64(ids["doc_id"].cast("long")).alias("hash")), "hash")

    def part(inside: bool) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                hashes = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
                rows = batch.filter(pa.array(may_hold(bits.value, hashes) == inside))
                yield pa.RecordBatch.from_arrays(rows.columns[:-1], schema=pa.schema(list(rows.schema)[:-1]))

        return docs.select("*", F.xxhash64(docs["doc_id"].cast("long"))).mapInArrow(choose, docs.schema)

    return part(True), part(False)
