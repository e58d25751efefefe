"""Passages of benchmark items in training documents, by a prefix-filtered set join.

Each item is cut into windows of ten words.  A window that occurs in a
document brings all its shingles along, so looking up one of them is enough:
the shingles are ordered by how many documents hold them, and only the rarest
of each window goes into the index.  Documents look up their shingles, bounds
on position and length rule out windows that would not fit, and the words
decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.tables import hash_filter, keep, map_rows, may_hold, read, text_rows
from candlewright.llm.words import Words, expand, runs_of, slices, split_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""A word in lower-cased text."""
INDEX_BYTES = 16 << 20
"""Benchmark text that may be sent to every executor; a larger benchmark is joined by shuffles."""

RESULT = "doc_id long, n_words long, hits array<struct<start:int,end:int>>, items array<string>"


class Index(NamedTuple):
    """Windows grouped by their rarest shingle: lookup[i] owns windows first[i] to first[i + 1]."""

    sizes: np.ndarray
    lookup: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    start: np.ndarray
    words: np.ndarray
    item: np.ndarray
    names: np.ndarray


def windows_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every window of every text; a short text with words is one window."""
    n = np.diff(words.first)
    counts = np.where(n >= WINDOW_WORDS, n - WINDOW_WORDS + 1, n > 0)
    return expand(words.first[:-1], counts), np.repeat(np.minimum(n, WINDOW_WORDS), counts)


def _sized(hashes: np.ndarray, sizes: np.ndarray) -> dict[int, np.ndarray]:
    return {int(n): runs_of(hashes, int(n)) for n in sizes}


def _window_shingles(words: Words) -> tuple[np.ndarray, ...]:
    """All shingles of all windows: window, position within it, hash; with the windows' starts and lengths."""
    start, length = windows_of(words)
    size = np.minimum(length, SHINGLE_WORDS)
    each = length - size + 1
    window, offset = np.repeat(np.arange(len(start)), each), expand(np.zeros(len(start), np.int64), each)
    hashes = np.zeros(len(window), np.uint64)
    for n, run in _sized(words.hashes, np.unique(size)).items():
        own = size[window] == n
        hashes[own] = run[start[window[own]] + offset[own]]
    return window, offset, hashes, start, length


def count_documents(docs: DataFrame, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """In how many of all documents each of the (sorted) shingles occurs."""
    shared = docs.sparkSession.sparkContext.broadcast((shingles, sizes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, sizes = shared.value
        total = np.zeros(len(shingles), np.int64)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            for run in _sized(words.hashes, sizes).values():
                at = np.minimum(np.searchsorted(shingles, run), len(shingles) - 1)
                known = np.flatnonzero(shingles[at] == run)
                total += np.bincount(np.unique(at[known] + words.text[known] * len(shingles)) % len(shingles), minlength=len(shingles))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    counts = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(shingles), np.int64)
    out[counts["at"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return out


def build_index(docs: DataFrame, names: list[str], texts: list[str]) -> Index:
    """Index the windows of the items by the shingle that the fewest documents hold."""
    words = split_words(pa.array(texts, pa.string()))
    window, offset, hashes, start, length = _window_shingles(words)
    sizes = np.unique(np.minimum(length, SHINGLE_WORDS))
    distinct = np.unique(hashes)
    spread = count_documents(docs, distinct, sizes)[np.searchsorted(distinct, hashes)] if len(distinct) else hashes
    order = np.lexsort((hashes, spread, window))
    order = order[np.r_[True, window[order][1:] != window[order][:-1]][: len(order)]]  # one per window: the rarest
    order = order[np.argsort(hashes[order], kind="stable")]
    lookup, first = np.unique(hashes[order], return_index=True)
    own = window[order]
    return Index(sizes, lookup, np.r_[first, len(order)], offset[order], length[own], start[own],
                 words.hashes, words.text[start[own]], np.array(names, object))


def find_windows(words: Words, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of an indexed window: its first word, its length and its item."""
    found = [(np.zeros(0, np.int64),) * 3]
    for run in _sized(words.hashes, index.sizes).values() if len(index.lookup) and len(words.hashes) else ():
        at = np.minimum(np.searchsorted(index.lookup, run), len(index.lookup) - 1)
        place = np.flatnonzero(index.lookup[at] == run)
        each = np.diff(index.first)[at[place]]
        window, place = expand(index.first[at[place]], each), np.repeat(place, each)
        start = place - index.offset[window]
        fits = (start >= words.first[words.text[place]]) & (start + index.length[window] <= words.first[words.text[place] + 1])
        window, start = window[fits], start[fits]
        same = np.ones(len(window), bool)
        for k in range(WINDOW_WORDS):
            at = np.minimum(k, index.length[window] - 1)
            same &= index.words[index.start[window] + at] == words.hashes[start + at]
        found.append((start[same], index.length[window][same], index.item[window][same]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matcher(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            start, length, item = find_windows(words, index)
            steps = np.bincount(start, minlength=len(words.hashes) + 1) - np.bincount(start + length, minlength=len(words.hashes) + 1)
            hit = np.r_[False, np.cumsum(steps)[:-1] > 0, False]
            hit_starts, hit_ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(~hit[1:] & hit[:-1])
            hits, items = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            for a, b in zip(hit_starts.tolist(), hit_ends.tolist()):
                while a < b:  # neighbouring texts may touch
                    text = words.text[a]
                    stop = min(b, int(words.first[text + 1]))
                    hits[text].append({"start": a - int(words.first[text]), "end": stop - int(words.first[text])})
                    a = stop
            for pair in np.unique(words.text[start] * len(index.names) + item).tolist():
                text, name = divmod(pair, len(index.names))
                if index.names[name] is not None:
                    items[text].add(index.names[name])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)),
                 pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                ["doc_id", "n_words", "hits", "items"],
            )

    return match


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shingle of every window of the items, with its place in the window and the window's words: a row each."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        window, offset, hashes, start, length = _window_shingles(words)
        flat = pa.array(words.hashes[expand(start[window], length[window])].view(np.int64))
        content = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length[window])], pa.int32()), flat)
        yield pa.RecordBatch.from_arrays(
            [batch.column("name").take(pa.array(words.text[start[window]])), pa.array(hashes.view(np.int64)), pa.array(offset.astype(np.int32)), content],
            ["name", "shingle", "place", "words"],
        )


def _document_shingles(shared, sizes: list[int], around: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents' shingles that a filter lets through: a row each, with the words ``around`` it, or one for each document."""
    reach = WINDOW_WORDS - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            first, last = words.first[words.text], words.first[words.text + 1]
            for n, hashes in _sized(words.hashes, np.array(sizes)).items():
                at = np.flatnonzero(may_hold(shared.value, hashes) & (np.arange(len(hashes)) + n <= last))
                if not around:
                    at = at[np.unique(np.stack([words.text[at].astype(np.uint64), hashes[at]]), axis=1, return_index=True)[1]]
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64))], ["shingle"])
                    continue
                for part in np.array_split(at, len(at) // 50_000 + 1):
                    place = part[:, None] + np.arange(-reach, reach + 1)
                    inside = (place >= first[part][:, None]) & (place < last[part][:, None])
                    near = np.where(inside, words.hashes[np.clip(place, 0, max(len(words.hashes) - 1, 0))], 0).astype(np.uint64).view(np.int64)
                    near = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * (2 * reach + 1), pa.int32()), pa.array(near.ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row").take(pa.array(words.text[part])), pa.array(hashes[part].view(np.int64)), pa.array((part - first[part]).astype(np.int32)), near],
                        ["row", "shingle", "at", "near"],
                    )

    return run


def _row_key(text: Column) -> Column:
    """What tells rows apart here: rows of equal text have equal hits."""
    return F.md5(F.coalesce(text, F.lit("")))


def _join_by_shuffle(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The same for a benchmark too large to send around: the index is a table.  Hits are single words here.

    As in the small index, each window is listed under the shingle that the fewest
    documents hold, and documents meet it there.
    """
    sizes = list(range(1, SHINGLE_WORDS + 1))
    rows = docs.withColumn("row", _row_key(F.col("text")))
    shingles = keep(items.distinct().mapInArrow(_item_shingles, "name string, shingle long, place int, words array<long>").distinct(), "item-shingles")
    spread = docs.select("text").mapInArrow(_document_shingles(hash_filter(shingles, "shingle"), sizes, False), "shingle long")
    spread = spread.groupBy("shingle").agg(F.count("*").alias("spread"))
    # A window with a shingle that no document holds is in none of them: it gets a spread of 0 and goes.
    index = shingles.select("shingle", "place", "words").distinct().join(spread, "shingle", "left")
    index = index.groupBy("words").agg(F.min(F.struct(F.coalesce("spread", F.lit(0)).alias("spread"), "shingle", "place")).alias("rarest"))
    index = keep(index.where("rarest.spread > 0").select("words", "rarest.shingle", "rarest.place"), "index")
    places = rows.select("row", "text").mapInArrow(
        _document_shingles(hash_filter(index, "shingle"), sizes, True), "row string, shingle long, at int, near array<long>"
    )
    found = places.join(index, "shingle").where(F.slice("near", F.lit(WINDOW_WORDS) - F.col("place"), F.size("words")) == F.col("words"))
    found = keep(found.select("row", (F.col("at") - F.col("place")).alias("start"), "words").distinct(), "found")
    names = found.select("row", "words").distinct().join(shingles.select("words", "name").distinct(), "words")
    names = names.groupBy("row").agg(F.array_sort(F.collect_set("name")).alias("items"))
    hit = found.select("row", F.explode(F.sequence("start", F.expr("start + size(words) - 1"))).alias("start")).distinct()
    hits = hit.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", (F.col("start") + 1).alias("end")))).alias("hits"))
    return rows.join(names, "row", "left").join(hits, "row", "left").select(
        "doc_id",
        F.regexp_count(F.lower("text"), F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
        F.coalesce("hits", F.expr("array()")).alias("hits"),
        F.coalesce("items", F.expr("array()")).alias("items"),
        "row",
    )


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(benchmark["item_id"].cast("string").alias("name"), F.coalesce(benchmark["text"], F.lit("")).alias("text"))


def small_index(docs: DataFrame, items: DataFrame, index_bytes: int) -> Broadcast[Index] | None:
    """The index on every executor, or None if the benchmark's text is larger than ``index_bytes``."""
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > index_bytes:
        return None
    found = items.distinct().toPandas().sort_values(["name", "text"])
    return docs.sparkSession.sparkContext.broadcast(build_index(docs, found["name"].tolist(), found["text"].tolist()))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Where documents repeat ten or more consecutive words of a benchmark item.

    One row per document row: doc_id, n_words, hits (the word positions covered
    by windows, end exclusive) and items (ids of the items met, as sorted text).
    An item of one to nine words counts where it occurs as a whole.  Null and
    empty texts have no words; items without words match nothing; windows of an
    item without id are hits that name no item.  Repeated items count once.
    """
    docs, items = text_rows(docs), _items(benchmark)
    index = small_index(docs, items, index_bytes)
    return _join_by_shuffle(docs, items).drop("row") if index is None else docs.mapInArrow(_matcher(index), RESULT)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The documents that share no window with the benchmark, in their own columns.

    Each row is judged by its own text, whatever its doc_id.
    """
    index = small_index(text_rows(docs), _items(benchmark), index_bytes)
    if index is None:
        hit = _join_by_shuffle(text_rows(docs), _items(benchmark)).where("size(hits) > 0").select(F.col("row").alias("_hit_row")).distinct()
        return docs.join(hit, _row_key(docs["text"]) == F.col("_hit_row"), "left_anti")

    def drop(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        hit = np.zeros(batch.num_rows, bool)
        hit[words.text[find_windows(words, index.value)[0]]] = True
        return batch.filter(pa.array(~hit))

    return map_rows(docs, drop)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the table ``benchmark``, with a digest of the items met."""
    found = find_benchmark_text(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
