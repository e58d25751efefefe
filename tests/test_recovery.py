"""Rejected ticks: which are repaired, what becomes of the rest, and the reference SQL."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from candlewright.operators.recovery import repair_rejected
from candlewright.plans import decode_jobs
from candlewright.plans import reference_sql as ref
from candlewright.sources.topics import decode_ticks
from tests.builders import messages, tick_payload, ts
from tests.conftest import assert_matches_sql, data_dir

T0 = "2026-01-20 10:00:00"


def test_only_harmless_faults_are_repaired(spark):
    # Payloads are deliberately faulty and made up for the test.
    tick = lambda **fields: json.dumps(json.loads(tick_payload("S", "AAAUSD", 1.5, T0)) | fields).encode()
    harmless = [
        tick(mid="12.5"), tick(ask="-1e2", number="17"), tick(dateTime="2026-01-20 10:00:00.250"),
        tick(dateTime="2026-01-20T10:00:00", receiveDateTime="2026-01-20 10:00:01", bid="3"),
        tick(mid="2", note='say "mid": "x"', deep={"mid": "1"}),
    ]
    lasting = [
        None, b"[1]", tick()[:40], tick(mid=" 12.5"), tick(mid="012"), tick(mid=""), tick(number="1.0"), tick(isTradable="true"),
        tick(dateTime="2026-02-30 10:00:00"), tick(dateTime="2026-01-20 10:00:00.25"), tick(dateTime=None, mid="1"),
        tick(source=None, mid="1"), tick(source=5), tick(mid="1", bid="none"),
    ]
    rows = [(value, 0, i, T0) for i, value in enumerate([*harmless, *lasting, tick()])]
    found = {r["_offset"]: r for r in repair_rejected(messages(spark, rows + rows[:1])).collect()}
    assert sorted(found) == list(range(len(rows) - 1))
    assert [i for i in sorted(found) if found[i]["recovered"]] == list(range(len(harmless)))
    assert found[0]["mid"] == 12.5 and found[1]["ask"] == -100.0 and found[1]["number"] == 17
    assert found[2]["date_time"] == ts("2026-01-20 10:00:00.250")
    assert found[3]["date_time"] == ts(T0) and found[3]["receive_date_time"] == ts("2026-01-20 10:00:01")
    assert json.loads(found[4]["value"])["note"] == 'say "mid": "x"'
    assert all(found[i]["raw"] == (v and v.decode()) for i, v in enumerate([*harmless, *lasting]))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_recovery_publishes_ticks_and_keeps_the_rest(spark, name):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.glob("rejected_tick_recovery-*"))
    recovered = decode_jobs.rejected_tick_recovery(spark, data_dir(name))
    assert_matches_sql(recovered, data_dir(name), ref.REJECTED_TICK_RECOVERY_SQL, name)
    (run,) = set(folder.glob("rejected_tick_recovery-*")) - before
    sent = spark.read.parquet(f"{run}/topics").selectExpr(
        "key", "value", "topic", "0 as partition", "monotonically_increasing_id() as offset", "timestamp'2026-01-20' as timestamp", "0 as timestampType"
    )
    assert decode_ticks(sent).count() == recovered.count() > 0
    rejected = decode_jobs.quarantine_ticks(decode_jobs.tick_messages(spark, data_dir(name)))
    assert spark.read.parquet(f"{run}/quarantine").count() == rejected.count() - recovered.count()
