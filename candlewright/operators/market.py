"""The market for a symbol across all of its price sources."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE_INPUT = ["source", "symbol", "ask", "bid", "is_tradable", "date_time", "_timestamp", "_partition", "_offset"]
VALID_SECONDS = 60
SLICE_SECONDS = 300
"""A busy symbol is spread over tasks by slices of time; each also gets the quotes still valid when it begins."""

MARKET = (
    "_partition int, _offset long, symbol string, date_time long, sources long, "
    "best_bid double, bid_source string, best_ask double, ask_source string, crossed boolean"
)


def _whole_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by symbol and slice, in tables that hold every slice they hold as a whole."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        symbol, part = batch.column("symbol"), batch.column("slice")
        key = symbol[-1], part[-1]
        begin = batch.num_rows - pc.sum(pc.and_(pc.equal(symbol, key[0]), pc.equal(part, key[1]))).as_py()
        if held and (begin or key != last):
            yield pa.Table.from_batches([*held, batch.slice(0, begin)])
            held = []
        elif begin:
            yield pa.Table.from_batches([batch.slice(0, begin)])
        held.append(batch.slice(begin))
        last = key
    if held:
        yield pa.Table.from_batches(held)


def _market(valid: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The market after every tick, from ticks sorted by symbol, slice of time and event order.

    Most slices hold a few ticks, so many are worked on at once.
    """

    def market(ticks: pa.Table) -> pa.Table:
        time, own, part = (ticks.column(c).to_numpy() for c in ("time", "own", "slice"))
        symbol = ticks.column("symbol").combine_chunks().dictionary_encode().indices.to_numpy()
        at, row = np.arange(len(time)), np.flatnonzero(own)
        begins = np.append(True, (symbol[1:] != symbol[:-1]) | (part[1:] != part[:-1]))
        first = np.maximum.accumulate(np.where(begins, at, 0))  # of the tick's slice
        names = pa.array(sorted(pc.unique(ticks.column("source")).to_pylist()), pa.string())  # by code point
        source = pc.index_in(ticks.column("source"), names).to_numpy()
        pairs, place = np.unique(first * len(names) + source, return_inverse=True)
        number = place - np.searchsorted(pairs, first * len(names))  # of the source in its slice
        usable = ticks.column("is_tradable").fill_null(False).to_numpy()
        sources, best, who = np.zeros(len(row), np.int64), {}, {}
        for side in ("bid", "ask"):
            best[side], who[side] = np.full(len(row), -np.inf), np.full(len(row), -1)
        for n in range(number.max() + 1):  # by name; of equal prices the first source counts
            newest = np.maximum.accumulate(np.where(number == n, at, -1))[row]
            counts = (newest >= first[row]) & usable[newest] & (time[row] - time[newest] <= valid)
            sources += counts
            for side, sign in (("bid", 1), ("ask", -1)):
                price = sign * ticks.column(side).to_numpy()[newest]  # null is NaN, which is never better
                better = counts & (price > best[side])
                best[side][better], who[side][better] = price[better], source[newest[better]]
        price = {side: pa.array(sign * best[side], mask=who[side] < 0) for side, sign in (("bid", 1), ("ask", -1))}
        named = {side: names.take(pa.array(who[side], mask=who[side] < 0)) for side in who}
        crossed = pa.array(best["bid"] > -best["ask"], mask=(who["bid"] < 0) | (who["ask"] < 0))
        kept = ticks.take(row)
        columns = [kept.column(c) for c in ("_partition", "_offset", "symbol", "time")]
        columns += [pa.array(sources), price["bid"], named["bid"], price["ask"], named["ask"], crossed]
        return pa.table(columns, names=[field.split()[0] for field in MARKET.split(", ")])

    def markets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ticks in _whole_slices(batches):
            yield from market(ticks).to_batches()

    return markets


def consolidated_quotes(ticks: DataFrame, valid_seconds: int = VALID_SECONDS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The best tradable bid and ask of a symbol across its sources, after every tick.

    A source quotes what its newest tick says, in order of event time and then of
    arrival.  The quote counts while it is tradable and at most ``valid_seconds``
    old.  ``sources`` is the number of quotes that count; prices and their sources are
    null where no quote has one.  ``crossed`` tells that a source bids more than
    another one asks.
    """
    micros = F.unix_micros("date_time")
    length, valid = slice_seconds * 1_000_000, valid_seconds * 1_000_000
    rows = ticks.select(
        "source", "symbol", "ask", "bid", "is_tradable", "_partition", "_offset",
        micros.alias("time"), F.unix_micros("_timestamp").alias("arrived"), F.floor(micros / length).alias("own_slice"),
    )
    reach = F.floor((F.col("time") + valid) / length)  # the last slice in which the tick's quote can count
    rows = rows.withColumn("slice", F.explode(F.sequence("own_slice", reach))).withColumn("own", F.col("slice") == F.col("own_slice"))
    order = ["symbol", "slice", "time", *(F.asc_nulls_last(c) for c in ("arrived", "_partition", "_offset"))]
    rows = rows.repartition("symbol", "slice").sortWithinPartitions(*order).drop("own_slice", "arrived")
    out = rows.mapInArrow(_market(valid), MARKET)
    return out.withColumn("date_time", F.timestamp_micros("date_time"))
