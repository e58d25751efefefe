"""candlewright: market-data candles on Apache Spark.

Turns price ticks from a message topic (or a Parquet copy of it) into
open/high/low/close/volume candles, keeps candle tables current from a
changelog of candle versions, loads ticks incrementally into partitioned
tables, and answers series, audit and data-quality queries.  Every transform
is a ``DataFrame -> DataFrame`` function that works the same on batch and
streaming DataFrames; I/O stays at the edges (``sources`` and ``plans``).
"""

__all__ = ["grains", "schemas", "session"]
