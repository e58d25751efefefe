"""Load-test tick builders shaped after the real tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.functions.ordering import arrival_key
from candlewright.operators.synthetic import derive_quotes as quotes, quote_ticks, random_walk_ticks
from candlewright.plans.common import ticks
from candlewright.session import shared_dir


def derive_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ask and bid around each tick's mid with a per-symbol spread from its first price."""
    return quotes(ticks(spark, tables_dir, ["symbol", "mid", "_timestamp", "_partition", "_offset"]))


def synthetic_ticks(spark: SparkSession, tables_dir: str, scale: float = 1.0, block_size: int = 100_000) -> DataFrame:
    """A random-walk tick table shaped like the topic: same symbols, sources, span and size.

    Per symbol it generates ``scale`` times as many ticks as the topic holds,
    spread evenly over the symbol's observed time range and starting at its
    first observed price.  Generation is split into blocks of ``block_size``
    ticks so that a busy symbol spreads over many tasks.  The topic is read
    once, for one row per symbol.
    """
    t = ticks(spark, tables_dir, ["source", "symbol", "mid", "date_time", "_timestamp", "_partition", "_offset"])
    key = F.when(F.col("mid").isNotNull(), arrival_key(F.col("_timestamp"), F.col("_partition"), F.col("_offset")))
    stats = t.groupBy("symbol").agg(
        F.ceil(F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("n"),
        F.min_by("mid", key).alias("first_mid"),
        F.min("date_time").alias("t0"),
        F.max("date_time").alias("t1"),
        F.collect_set("source").alias("sources"),
    )
    shared_dir(spark)
    stats = stats.checkpoint()
    sources = sorted(r[0] for r in stats.select(F.explode("sources")).distinct().collect())
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given as a number, as Spark would merge such small partitions
    blocks = stats.drop("sources").select(
        "*",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("n") / F.lit(block_size)).cast("bigint") - 1)).alias(
            "block"
        ),
    ).repartition(tasks, "symbol", "block")
    seq = F.explode(
        F.sequence(
            F.col("block") * F.lit(block_size),
            F.least(F.col("n"), (F.col("block") + 1) * F.lit(block_size)) - 1,
        )
    )
    plan = blocks.select("symbol", "n", "first_mid", "t0", "t1", seq.alias("seq"))
    span = F.unix_micros("t1") - F.unix_micros("t0")
    vol_draw = F.pmod(F.xxhash64(F.lit(11), F.col("symbol")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    plan = plan.select(
        "symbol",
        "seq",
        F.timestamp_seconds(
            F.floor((F.unix_micros("t0") + F.floor(span * F.col("seq") / F.col("n"))) / F.lit(1_000_000))
        ).alias("date_time"),
        F.coalesce(F.col("first_mid"), F.lit(100.0)).alias("start_price"),
        (F.lit(0.0005) + vol_draw * F.lit(0.0015)).alias("volatility"),
    )
    return quote_ticks(random_walk_ticks(plan, sources, block_size=block_size))
