"""Passages of fifty or more words that occur in several documents, by a sparse suffix array.

Only suffixes that begin at anchors are sorted: in every stretch of fifty words
the ten-word run with the smallest hash is an anchor, so equal passages have
equal anchors.  Neighbours in the sorted order share the longest beginnings;
each is compared with the nearest ones of other documents, to the right from the
anchor and to the left of it.  Where an anchor is so common that documents
further away could share more to its left, the few stretches left open are
looked up among all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewright.llm.tables import hash_filter, keep, kept, may_hold, read, split_by_id, text_rows
from candlewright.llm.words import Words, expand, mix, runs_of, slices, split_words

PASSAGE_WORDS = 50
ANCHOR_WORDS = 10
LEFT_WORDS = PASSAGE_WORDS - ANCHOR_WORDS
NEIGHBOURS = 8
"""Documents compared on either side.  What those beyond could add is settled by ``shared_windows``."""

SUFFIX = "suffix binary, before binary, doc_id long, places array<int>"
FOUND = "doc_id long, start int, end int, key long, suffix binary, before binary, places array<int>"
SPANS = "doc_id long, start int, end int, key long"


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors among all words, and the hashes of their ten-word runs."""
    if len(words.hashes) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = runs_of(words.hashes, ANCHOR_WORDS)
    reach = PASSAGE_WORDS - ANCHOR_WORDS + 1
    lowest = np.lib.stride_tricks.sliding_window_view(runs, reach)[: len(runs) - PASSAGE_WORDS + 1].argmin(axis=1)
    begin = np.arange(len(lowest))
    begin = begin[begin + PASSAGE_WORDS <= words.first[words.text[begin] + 1]]
    at = np.unique(begin + lowest[begin])
    return at, runs[at]


def short_hashes(words: Words) -> np.ndarray:
    """16 bits for each word; 0 stands for the end of a text."""
    return np.maximum((words.hashes >> np.uint64(48)).astype(np.uint16), 1)


def window_keys(short: np.ndarray) -> np.ndarray:
    """Hash of every fifty consecutive words along the last axis, put together from runs of 1, 2, 4 ... words."""
    run, size, done = short.astype(np.uint64), 1, 0
    out = np.zeros(short.shape, np.uint64)
    while size <= PASSAGE_WORDS:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
        if PASSAGE_WORDS & size:
            out = out[..., : max(run.shape[-1] - done, 0)] * factor + run[..., done:]
            done += size
        run, size = run[..., :-size] * factor + run[..., size:], size * 2
    return mix(out)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        at, runs = anchors(words)
        ids = batch.column("doc_id").take(pa.array(words.text[at]))
        yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), ids], ["run", "doc_id"])


def shared_anchors(docs: DataFrame) -> Broadcast[np.ndarray]:
    """A filter of the anchors that occur in more than one document."""
    runs = docs.mapInArrow(_anchor_rows, "run long, doc_id long").groupBy("run").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    return hash_filter(runs.where("a <> b"), "run")


def _suffixes(shared) -> Callable:
    """A row per shared anchor: the fifty words from it on and the forty before it, backwards, as 16-bit hashes.

    Where a document repeats itself, equal anchors are one row with several places.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            at, runs = anchors(words)
            at = at[may_hold(bits, runs)]
            first, last = words.first[words.text[at]], words.first[words.text[at] + 1]
            short = short_hashes(words)
            sides = []
            for place in (at[:, None] + np.arange(PASSAGE_WORDS), at[:, None] - 1 - np.arange(LEFT_WORDS)):
                inside = (place >= first[:, None]) & (place < last[:, None])
                sides.append(np.where(inside, short[np.clip(place, 0, max(len(short) - 1, 0))], 0).astype(">u2"))
            text = words.text[at].astype(">u4").view(">u2").reshape(len(at), 2)
            rows = np.ascontiguousarray(np.hstack([text, *sides])).view(f"V{4 + 2 * (PASSAGE_WORDS + LEFT_WORDS)}").ravel()
            _, one, which = np.unique(rows, return_index=True, return_inverse=True)
            places = pa.array((at - first)[np.argsort(which, kind="stable")].astype(np.int32))
            places = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(which, minlength=len(one)))], pa.int32()), places)
            sides = [
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * x.shape[1]), len(one), [None, pa.py_buffer(x[one].tobytes())]).cast(pa.binary())
                for x in sides
            ]
            ids = batch.column("doc_id").take(pa.array(words.text[at[one]]))
            yield pa.RecordBatch.from_arrays([*sides, ids, places], ["suffix", "before", "doc_id", "places"])

    return suffixes


def _hashes(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u2").reshape(-1, n)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words from the first column on, row by row."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def match_neighbours(rows: pa.Table, new: np.ndarray) -> pa.Table:
    """Passages that the rows marked ``new`` share with the nearest rows of other documents on either side.

    Result rows with a key are not passages yet, but windows of fifty words that
    a row further away might share.
    """
    ids, places = rows.column("doc_id").to_numpy(), rows.column("places").combine_chunks()
    right, left = _hashes(rows.column("suffix"), PASSAGE_WORDS), _hashes(rows.column("before"), LEFT_WORDS)
    change = np.flatnonzero(ids[1:] != ids[:-1]) + 1
    run = np.searchsorted(change, np.arange(len(ids)), side="right")
    bounds = np.r_[0, change, len(ids)]
    # All passages of a row hold its anchor, so together they are one stretch.
    start, end, reach = (np.zeros(len(ids), np.int64) for _ in range(3))
    for step in (*range(-NEIGHBOURS, 0), *range(1, NEIGHBOURS + 1)):
        me = np.flatnonzero(new & (run + step >= 0) & (run + step <= len(change)))
        other = bounds[run[me] + step] if step > 0 else bounds[run[me] + step + 1] - 1
        after = _common(right[me], right[other])
        # Rows not compared, behind the nearest of this run or beyond the last run, share at most as much to the right.
        more = (np.diff(bounds)[run[me] + step] > 1) | (abs(step) == NEIGHBOURS)
        reach[me] = np.maximum(reach[me], np.where(more, after, 0))
        apart = ids[me] != ids[other]
        me, other, after = me[apart], other[apart], after[apart]
        before = _common(left[me], left[other])
        long = after + before >= PASSAGE_WORDS
        me = me[long]
        start[me] = np.minimum(start[me], -before[long])
        end[me] = np.maximum(end[me], after[long])
    if isinstance(places, pa.ChunkedArray):
        places = pa.concat_arrays(places.chunks) if places.num_chunks else pa.array([], places.type)
    counts, all_places = places.value_lengths().to_numpy(zero_copy_only=False), places.flatten().to_numpy(zero_copy_only=False)
    firsts = np.cumsum(counts) - counts

    def spans(row: np.ndarray, low: np.ndarray, high: np.ndarray, key: pa.Array) -> pa.Table:
        """A span around every place of each row."""
        each = np.repeat(np.arange(len(row)), counts[row])
        at = all_places[expand(firsts[row], counts[row])]
        columns = [ids[row[each]], (at + low[each]).astype(np.int32), (at + high[each]).astype(np.int32), key.take(pa.array(each))]
        return pa.table(columns, ["doc_id", "start", "end", "key"])

    hit = np.flatnonzero(end > start)
    passages = spans(hit, start[hit], end[hit], pa.nulls(len(hit), pa.int64()))
    row, before, keys = open_windows(right, left, start, end, reach)
    return pa.concat_tables([passages, spans(row, -before, PASSAGE_WORDS - before, pa.array(keys.view(np.int64)))])


def open_windows(right: np.ndarray, left: np.ndarray, start: np.ndarray, end: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows around anchors that exceed the passage found and share no more than ``reach`` words to the right: row, words before the anchor, key."""
    row = np.flatnonzero(reach >= ANCHOR_WORDS)
    before = np.arange(LEFT_WORDS + 1)
    after = PASSAGE_WORDS - before
    column = lambda x: x[row][:, None]
    fits = (before <= column((left != 0).sum(axis=1))) & (after <= column(np.minimum((right != 0).sum(axis=1), reach)))
    fits &= (before > -column(start)) | (after > column(end))
    at, before = np.nonzero(fits)
    keys = window_keys(np.hstack([left[row][:, ::-1], right[row]]))
    return row[at], before, keys[at, LEFT_WORDS - before]


def _output(found: pa.Table, border: pa.Table) -> Iterator[pa.RecordBatch]:
    """Passages, and rows at the border of a task's share, in one layout."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("key", pa.int64()),
                        ("suffix", pa.binary()), ("before", pa.binary()), ("places", pa.list_(pa.int32()))])
    for part in (found, border):
        columns = [part.column(f.name).cast(f.type) if f.name in part.column_names else pa.nulls(part.num_rows, f.type) for f in schema]
        yield from pa.table(columns, schema=schema).combine_chunks().to_batches()


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in a task's sorted share.  Its outermost documents' rows go out too, to meet those of the next share."""
    held, fresh, begun = None, np.zeros(0, bool), False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        new = np.r_[fresh, np.ones(batch.num_rows, bool)]
        ids = rows.column("doc_id").to_numpy()
        change = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        if not begun and len(change) >= NEIGHBOURS:
            begun = True
            yield from _output(rows.slice(0, 0).select(["doc_id"]), rows.slice(0, change[NEIGHBOURS - 1]))
        last = change[-NEIGHBOURS] if len(change) >= NEIGHBOURS else 0  # from here on rows still lack next neighbours
        ready = new.copy()
        ready[last:] = False
        yield from _output(match_neighbours(rows, ready), rows.slice(0, 0))
        cut = change[-2 * NEIGHBOURS] if len(change) >= 2 * NEIGHBOURS else 0
        held, fresh = rows.slice(cut), new[cut:].copy()
        fresh[: last - cut] = False
    if held is not None:
        own = held.slice(int((~fresh).sum()))
        yield from _output(match_neighbours(held, fresh), own)


def _border_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _neighbours(batches):
        yield batch.select(["doc_id", "start", "end", "key"]).filter(pa.compute.is_valid(batch.column("start")))


def shared_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Those of the ``windows`` left open that another document holds, and a few others, which ``occurrences`` drops."""
    bits = hash_filter(windows, "key")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            keys = window_keys(short_hashes(words))
            at = np.flatnonzero(may_hold(bits.value, keys))
            at = at[at + PASSAGE_WORDS <= words.first[words.text[at] + 1]]
            ids = batch.column("doc_id").take(pa.array(words.text[at]))
            yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), ids], ["key", "doc_id"])

    held = docs.mapInArrow(holders, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    shared = hash_filter(held.where("a <> b"), "key")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, batch.column("key").to_numpy().view(np.uint64))))

    return windows.select("key", "doc_id", "start", "end").mapInArrow(choose, "key long, doc_id long, start int, end int").drop("key")


def _stretch_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of fifty words within the ``spans`` of each text: a row each."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        keys = window_keys(short_hashes(words))
        spans = batch.column("spans")
        text = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy(zero_copy_only=False))
        low, high = (spans.flatten().field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "end"))
        high = np.minimum(high, np.diff(words.first)[text])  # another row of the same doc_id may be shorter
        counts = np.maximum(high - low - PASSAGE_WORDS + 1, 0)
        at = np.unique(expand(words.first[text] + low, counts))
        ids = batch.column("doc_id").take(pa.array(words.text[at]))
        yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), ids, pa.array((at - words.first[words.text[at]]).astype(np.int32))], ["key", "doc_id", "start"])


def occurrences(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The passages in the stretches ``found`` (doc_id, start, end), named by where they occur first."""
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    texts = split_by_id(docs, spans.select("doc_id"))[0].join(spans, "doc_id")
    windows = keep(texts.mapInArrow(_stretch_windows, "key long, doc_id long, start int"), "windows")
    firsts = windows.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
    firsts = firsts.where(F.col("first.doc_id") < F.col("last")).select("key", F.col("first.doc_id").alias("first_id"), F.col("first.start").alias("first_start"))
    # First occurrences of consecutive windows are one passage.
    in_order = Window.partitionBy("first_id").orderBy("first_start")
    begins = F.when(F.col("first_start") - F.lag("first_start").over(in_order) == 1, None).otherwise(F.col("first_start"))
    firsts = firsts.withColumn("begins", begins).withColumn("begins", F.last("begins", ignorenulls=True).over(in_order))
    met = windows.join(firsts, "key").withColumn("shift", F.col("start") - F.col("first_start"))
    group = ["doc_id", "first_id", "begins", "shift"]
    run = F.col("start") - F.dense_rank().over(Window.partitionBy(*group).orderBy("start"))  # rows of a repeated doc_id tie
    met = met.withColumn("run", run).groupBy(*group, "run").agg(F.min("start").alias("start"), (F.max("start") + PASSAGE_WORDS).alias("end"))
    return met.select(
        "doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"),
        F.concat_ws(":", "first_id", "begins").alias("passage_id"),
        ((F.col("doc_id") == F.col("first_id")) & (F.col("shift") == 0)).alias("kept"),
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every occurrence of the passages that several documents share.

    A passage is 50 or more consecutive words, equal but for case and
    punctuation.  Result, one row per occurrence: doc_id, start and end (word
    positions, end exclusive), n_words, passage_id (doc_id and start of the
    passage's first occurrence) and kept (true for that occurrence alone).  A
    document that holds a part of a passage counts as an occurrence of it.
    Occurrences may overlap.  Every word of a row that is not kept also stands in
    an earlier occurrence, so removing all these rows leaves each text once.
    Repeats within one document don't count.  Null, empty and shorter texts and
    rows without doc_id give no rows; rows that repeat a doc_id are one document.
    """
    docs = text_rows(docs).where("doc_id is not null")
    order = ["suffix", "before", "doc_id"]
    with ExitStack() as tables:  # none of them is needed once the windows of all passages are written
        with kept(docs.mapInArrow(_suffixes(shared_anchors(docs)), SUFFIX), "suffixes") as suffixes:  # the range partitioning reads them twice
            found = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, FOUND)
            found = tables.enter_context(kept(found, "passages"))
        border = found.where("start is null").select(*order, "places").repartition(1).sortWithinPartitions(*order)  # a few rows per task
        border = tables.enter_context(kept(border.mapInArrow(_border_neighbours, SPANS), "border-passages"))
        found = found.where("start is not null").select("doc_id", "start", "end", "key").unionByName(border)
        passages = found.where("key is null").select("doc_id", "start", "end")
        return occurrences(docs, passages.unionByName(shared_windows(docs, found.where("key is not null"))))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the table ``documents`` that several documents share."""
    return repeated_passages(read(spark, tables_dir, "documents"))
