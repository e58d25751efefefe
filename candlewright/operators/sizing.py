"""Broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewright.session import shared_dir

MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` materialized, and marked for broadcast only if it has at most ``max_rows`` rows.

    The side is checkpointed to the session's checkpoint folder first, so it
    is computed once and its size is a count, not an estimate.  Above the
    limit it is returned as is and the join falls back to a shuffle join.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df
