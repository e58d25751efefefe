"""Past states of candles, and the price board of the tick stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from candlewright.operators.changelog import latest_versions
from candlewright.operators.history import candle_history
from candlewright.plans import changelog_jobs
from candlewright.plans import reference_sql as ref
from candlewright.plans.common import changelog
from candlewright.streaming import board
from tests.conftest import assert_matches_sql, assert_same_rows, data_dir, spark_rows

STATE = ["grain", "source", "symbol", "window_start_ts", "window_end_ts", "open", "high", "low", "close", "volume"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_candle_history_matches_its_sql(spark, folder):
    assert_matches_sql(changelog_jobs.candle_history(spark, data_dir(folder)), data_dir(folder), ref.CANDLE_HISTORY_SQL)


def test_states_valid_at_a_moment_are_the_newest_versions_until_then(spark):
    log = changelog(spark, data_dir("sf0.001"))
    history = candle_history(log, bucket_seconds=20)
    for moment in ("2026-01-27 12:00:00", "2026-02-03 00:00:30"):
        at = F.lit(moment).cast("timestamp")
        valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        newest = latest_versions(log.where(F.col("_timestamp") <= at))
        assert_same_rows(spark_rows(valid.select(*STATE)), spark_rows(newest.select(*STATE)), moment)
