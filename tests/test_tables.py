"""Table management: namespaces, candle and tick tables in the session catalog."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from candlewright.plans import changelog_jobs, decode_jobs, load_jobs
from candlewright.plans import reference_sql as ref
from candlewright.sources import tables
from tests.conftest import assert_matches_sql, data_dir


def test_table_setup_creates_replaces_and_drops(spark):
    d = data_dir("sf0.001")
    out = {r["table"]: r for r in decode_jobs.table_setup(spark, d, namespace="desk_test").collect()}
    assert {r["namespace"] for r in out.values()} == {"desk_test"}
    stored = spark.read.parquet(d + "/stored_candles.parquet")
    for g in ["1minute", "10minute", "1hour", "1day"]:
        assert out[f"candle_{g}"]["rows"] == stored.where(F.col("grain") == g).count()
    assert out["ticks"]["rows"] == spark.read.parquet(d + "/loaded_ticks.parquet").count()
    names = {t.name for t in spark.catalog.listTables("desk_test")}
    assert "raw_ticks" not in names and "ticks" in names
    spark.sql("CREATE TABLE desk_test.raw_ticks (symbol string) USING parquet")
    decode_jobs.table_setup(spark, d, namespace="desk_test")
    assert spark.catalog.tableExists("desk_test.raw_ticks")  # one that was there before stays
    tables.drop_namespace(spark, "desk_test", with_tables=True)
    assert not spark.catalog.databaseExists("desk_test")


def test_empty_text_survives_partition_folders(spark):
    from candlewright.operators.loads import high_water_mark
    from candlewright.sources.topics import decode_ticks
    from tests.builders import messages, tick_payload

    rows = messages(spark, [(tick_payload("", "", 1.0, "2026-01-20 10:00:00"), 0, 1, "2026-01-20 10:00:01")])
    path = tempfile.mkdtemp(prefix="empty-text-") + "/ticks"
    tables.write_tick_table(tables.tick_table_rows(decode_ticks(rows)), path)
    table = tables.read_tick_table(spark, path)
    assert [(r["source"], r["symbol"]) for r in table.collect()] == [("", "")]
    assert high_water_mark(table.limit(0)).select(F.unix_micros("high_water_mark")).first()[0] == 0


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (changelog_jobs.stored_candle_repair, ref.STORED_CANDLE_REPAIR_SQL),
        (load_jobs.tick_table_repair, ref.TICK_TABLE_REPAIR_SQL),
    ],
)
def test_repairs_and_correlations_match_sql(spark, job, sql):
    d = data_dir("odd")
    assert_matches_sql(job(spark, d), d, sql, job.__name__)
