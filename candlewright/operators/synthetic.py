"""Load-test tick builders: quotes around a mid price and random-walk tick tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions.ordering import arrival_key
from candlewright.operators.sizing import bounded_broadcast


def round5(c: F.Column) -> F.Column:
    """Round half up to 5 decimals, the same way on every engine."""
    return F.floor(c * F.lit(100000.0) + F.lit(0.5)) / F.lit(100000.0)


def spread_for(first_mid: F.Column) -> F.Column:
    """Quote spread fixed by a symbol's first price: 0.02% above 1000, else 0.1%, at least 0.01."""
    return F.when(first_mid > 1000, F.greatest(F.lit(0.01), first_mid * 0.0002)).otherwise(
        F.greatest(F.lit(0.01), first_mid * 0.001)
    )


def first_mids(ticks: DataFrame) -> DataFrame:
    """Per symbol: the mid of its first priced tick in arrival order."""
    key = F.when(F.col("mid").isNotNull(), arrival_key(F.col("_timestamp"), F.col("_partition"), F.col("_offset")))
    return ticks.groupBy("symbol").agg(F.min_by("mid", key).alias("first_mid"))


def derive_quotes(ticks: DataFrame) -> DataFrame:
    """Ask and bid as mid plus and minus half the symbol's spread, to 5 decimals.

    The per-symbol table has one row per instrument.  It is broadcast after
    its row count is checked, so the ticks of a busy symbol are never shuffled
    into one task; above the limit the join falls back to a shuffle join.
    """
    spreads = bounded_broadcast(first_mids(ticks).select("symbol", spread_for(F.col("first_mid")).alias("spread")))
    half = F.col("spread") / 2
    return ticks.join(spreads, "symbol", "left").select(
        "_partition",
        "_offset",
        "symbol",
        "mid",
        "spread",
        F.when(F.col("mid").isNotNull(), round5(F.col("mid") + half)).alias("ask"),
        F.when(F.col("mid").isNotNull(), round5(F.col("mid") - half)).alias("bid"),
    )


def _uniform(seed: int, *cols: F.Column) -> F.Column:
    """A deterministic draw in [0, 1) from a hash of the row's identity."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def _normal(seed: int, *cols: F.Column) -> F.Column:
    """A standard normal draw (Box-Muller over two hashed uniforms)."""
    u1 = F.greatest(_uniform(seed, *cols), F.lit(1e-300))
    u2 = _uniform(seed + 1, *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def random_walk_ticks(
    plan: DataFrame,
    sources: list[str],
    *,
    seed: int = 7,
    block_size: int = 100_000,
) -> DataFrame:
    """Random-walk ticks, one path per symbol, shared by all sources.

    ``plan`` has one row per tick to generate: ``symbol``, ``seq`` (0, 1,
    ... per symbol), ``date_time``, ``start_price`` and ``volatility``.  Each
    tick multiplies the price by ``1 + N(0, volatility)`` with a floor of
    0.01.  With ``S`` the running sum of log returns, the floored price is
    ``exp(S + max(ln(start), ln(0.01) - min(S so far)))``, so the walk needs
    only running sums and minimums.  Those run within fixed-size blocks of
    each symbol's sequence and are then offset by the totals of the earlier
    blocks, so no task holds a whole symbol.

    Spark can't tell how many ticks a plan makes, and could take them for the
    small side of a join and send them all to the driver.  So the joins here
    and in :func:`quote_ticks` say which side is the small one.
    """
    seq = F.col("seq")
    step = F.log1p(F.greatest(_normal(seed, F.col("symbol"), seq) * F.col("volatility"), F.lit(-0.999999)))
    steps = plan.withColumn("x", step).withColumn("block", F.floor(seq / F.lit(block_size)))
    in_block = Window.partitionBy("symbol", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("s_in", F.sum("x").over(in_block)).withColumn("m_in", F.min("s_in").over(in_block))
    blocks = steps.groupBy("symbol", "block").agg(F.sum("x").alias("b_sum"), F.min("s_in").alias("b_min"))
    earlier = Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("b_sum").over(earlier), F.lit(0.0))).withColumn(
        "prior_min", F.min(F.col("offset") + F.col("b_min")).over(earlier)
    )
    totals = bounded_broadcast(blocks.select("symbol", "block", "offset", "prior_min"))
    walk = steps.hint("merge").join(totals, ["symbol", "block"])
    s = F.col("offset") + F.col("s_in")
    run_min = F.least(F.coalesce(F.col("prior_min"), F.lit(float("inf"))), F.col("offset") + F.col("m_in"))
    lifted = F.greatest(F.log(F.col("start_price")), F.lit(math.log(0.01)) - run_min)
    mid = round5(F.exp(s + lifted))
    ident = [F.col("symbol"), seq]
    src = F.element_at(
        F.array(*[F.lit(x) for x in sources]),
        (F.pmod(F.xxhash64(F.lit(seed + 2), *ident), F.lit(len(sources))) + 1).cast("int"),
    )

    def markup(k: int) -> F.Column:
        draw = _uniform(seed + k, *ident)
        return F.when(draw < 0.9, F.lit(0.0)).otherwise(F.round(F.lit(0.01) + _uniform(seed + k + 10, *ident) * 0.19, 2))

    return walk.select(
        src.alias("source"),
        "symbol",
        mid.alias("mid"),
        markup(3).alias("ask_markup"),
        markup(4).alias("bid_markup"),
        (_uniform(seed + 5, *ident) < 0.98).alias("is_tradable"),
        "date_time",
        "seq",
    )


def quote_ticks(walk: DataFrame, *, seed: int = 7) -> DataFrame:
    """Ask, bid, tick number and receive time for generated mids.

    The spread is fixed per symbol by its first generated price
    (:func:`spread_for`); on 5% of ticks it is scaled by 0.95-1.05, never
    below 0.01% of mid.  Receive time is event time plus 0-300 ms.
    """
    firsts = bounded_broadcast(walk.groupBy("symbol").agg(F.min_by("mid", "seq").alias("first_mid")))
    ident = [F.col("symbol"), F.col("seq")]
    jitter = F.when(_uniform(seed + 20, *ident) < 0.05, F.lit(0.95) + _uniform(seed + 21, *ident) * 0.1).otherwise(1.0)
    spread = F.greatest(spread_for(F.col("first_mid")) * jitter, F.col("mid") * 0.0001)
    receive = F.timestamp_micros(
        F.unix_micros("date_time") + (F.pmod(F.xxhash64(F.lit(seed + 22), *ident), F.lit(301)) * 1000)
    )
    number = F.unix_micros("date_time") + F.pmod(F.xxhash64(F.lit(seed + 23), *ident), F.lit(1000))
    return walk.hint("merge").join(firsts, "symbol").select(
        "source",
        "symbol",
        round5(F.col("mid") + spread / 2).alias("ask"),
        round5(F.col("mid") - spread / 2).alias("bid"),
        "mid",
        "ask_markup",
        "bid_markup",
        "is_tradable",
        number.alias("number"),
        "date_time",
        receive.alias("receive_date_time"),
    )
