"""Feed reports: exact ones against SQL, approximate ones against their error bounds."""

from __future__ import annotations

import pytest
from candlewright.plans import reference_sql as ref
from candlewright.plans import decode_jobs
from candlewright.plans.common import tick_messages
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize(
    "job,sql",
    [
        (decode_jobs.tick_quarantine, ref.TICK_QUARANTINE_SQL),
    ],
)
def test_reports_match_sql(spark, job, sql):
    d = data_dir("odd")
    assert_matches_sql(job(spark, d), d, sql, job.__name__)


def _rank_ok(values, value, q, tol=0.01):
    """``value`` occurs and its rank among the sorted values is within tol*n of q*n."""
    n = len(values)
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == value]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= max(tol * n, 1)
