"""Load-test tick builders: quotes, and the blocked random walk against a plain loop."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from candlewright.operators.synthetic import random_walk_ticks
from candlewright.plans import reference_sql as ref
from candlewright.plans import synthetic_jobs as sj
from tests.builders import messages, tick_payload
from tests.conftest import assert_matches_sql, data_dir


def test_derive_quotes_matches_sql(spark):
    d = data_dir("odd")
    assert_matches_sql(sj.derive_quotes(spark, d), d, ref.DERIVE_QUOTES_SQL, "derive_quotes")


def test_blocked_walk_equals_sequential_walk(spark):
    n = 257
    plan = spark.range(n).select(
        F.lit("ZZZUSD").alias("symbol"), F.col("id").alias("seq"),
        F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("date_time"),
        F.lit(0.05).alias("start_price"), F.lit(0.3).alias("volatility"),
    )
    blocked = random_walk_ticks(plan, ["S1", "S2"], block_size=10).orderBy("seq").collect()
    single = random_walk_ticks(plan, ["S1", "S2"], block_size=10_000).orderBy("seq").collect()
    # Sequential reference: multiply by (1 + r) with a floor of 0.01, from the same draws.
    steps = _draws(spark, plan)
    price, expect = 0.05, []
    for x in steps:
        price = max(0.01, price * math.exp(x))
        expect.append(math.floor(price * 100000 + 0.5) / 100000)
    got_b = [r["mid"] for r in blocked]
    got_s = [r["mid"] for r in single]
    assert np.allclose(got_b, expect, rtol=1e-9, atol=1e-5)
    assert np.allclose(got_s, expect, rtol=1e-9, atol=1e-5)
    assert min(got_b) >= 0.01


def _draws(spark, plan):
    from candlewright.operators.synthetic import _normal

    x = F.log1p(F.greatest(_normal(7, F.col("symbol"), F.col("seq")) * F.col("volatility"), F.lit(-0.999999)))
    return [r[0] for r in plan.select(x.alias("x"), "seq").orderBy("seq").collect()]


def test_synthetic_ticks_shape(spark):
    d = data_dir("sf0.001")
    out = sj.synthetic_ticks(spark, d)
    real = spark.read.parquet(d + "/tick_messages.parquet")
    from candlewright.plans.common import ticks

    t = ticks(spark, d, ["symbol", "source"])
    assert out.count() == t.count()
    assert out.where("mid < 0.01 OR ask < bid OR ask IS NULL").count() == 0
    assert {r[0] for r in out.select("symbol").distinct().collect()} == {r[0] for r in t.select("symbol").distinct().collect()}
    assert real.count() > 0
    again = sj.synthetic_ticks(spark, d)
    assert out.exceptAll(again).count() == 0


def test_generated_ticks_are_never_broadcast(spark, tmp_path):
    # Ticks are made up for the test.
    rows = [(tick_payload("S", "A", 1.0, "2026-01-20 10:00:00"), 0, 1, "2026-01-20 10:00:01"),
            (tick_payload("T", "B", 2.0, "2026-01-20 11:00:00"), 0, 2, "2026-01-20 11:00:01")]
    messages(spark, rows).write.parquet(str(tmp_path / "tick_messages.parquet"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "3m")
    try:
        out = sj.synthetic_ticks(spark, str(tmp_path), scale=150_000, block_size=10_000)
        counts = {r["symbol"]: r["count"] for r in out.groupBy("symbol").count().collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert counts == {"A": 150_000, "B": 150_000}
