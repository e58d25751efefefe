"""Phrases whose words belong together, found by Toivonen mining.

A sample of the documents proposes phrases that are frequent.  One pass over all
documents then counts, exactly, the proposed phrases together with their negative
border: phrases that were not proposed although all their parts were.  A frequent
phrase in the border shows that the sample missed something, so what it makes
possible is counted in a further pass, until no frequent phrase is left to extend.
Phrases with a rare part are never counted, and most phrases have one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewright.llm.tables import hash_filter, keep, may_hold, read
from candlewright.llm.words import Words, expand, mix, runs_of, slices, split_words

LONGEST = 3
MIN_COUNT = 10
NESTED_PERCENT = 50
PER_LANGUAGE = 2000

SAMPLE_SHARE = 0.125
SAMPLE_COUNT = 2
"""The sample proposes what occurs this often in it.  Share and count affect the number of passes, never the result."""
HEAVY_PART = 10_000
"""Phrases with more than this fraction of all words are sent to every task: at most this many of each length exist."""
SALTS = 256

_BYTES = np.arange(256, dtype=np.uint8)
_ENDS_PIECE = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(_BYTES, np.frombuffer(b" \t", np.uint8))

COUNTS = "lang string, phrase string, n long"


def phrase_hashes(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words of the texts, a number for the language of each, and per length the first words of all phrases and the hashes from every word on.

    Lengths run from 1 to LONGEST.  Phrases stay within a piece of text; the same
    phrase has another hash in another language.
    """
    words = split_words(batch.column("text"), _IN_WORD)
    langs = batch.column("lang").dictionary_encode()
    codes = langs.indices.to_numpy(zero_copy_only=False)[words.text]
    salts = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs.dictionary.to_pylist()]
    single = mix(words.hashes ^ np.array(salts, np.uint64)[codes])
    piece = np.r_[0, np.cumsum(_ENDS_PIECE[words.data])][words.start] + words.text
    begins, hashes = [np.arange(len(single))], [single]
    for size in range(2, LONGEST + 1):
        begins.append(np.flatnonzero(piece[size - 1 :] == piece[: max(len(piece) - size + 1, 0)]))
        hashes.append(runs_of(single, size))
    return words, codes, begins, hashes


def spell(words: Words, begin: np.ndarray, size: np.ndarray) -> pa.Array:
    """The ``size`` words from each ``begin`` on, in lower case and joined by single spaces."""
    each = expand(begin, size)
    length = words.end[each] - words.start[each]
    stops = np.cumsum(length + 1)  # every word is followed by a space
    data = np.full(stops[-1] if len(stops) else 0, 32, np.uint8)
    letters = words.data[expand(words.start[each], length)]
    data[expand(stops - length - 1, length)] = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
    ends = stops[np.cumsum(size) - 1]
    inside = np.ones(len(data), bool)
    inside[ends - 1] = False  # but for the last of a phrase
    offsets = np.r_[0, ends - np.arange(1, len(ends) + 1)].astype(np.int32)
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def _count(extended: Broadcast | None, earlier: list[Broadcast]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count phrases whose parts, one word shorter, are all in ``extended`` but not all in one of the ``earlier`` filters.

    The first pass also counts single words, and under a null phrase all words of
    each language.  Without a filter all phrases shorter than the longest count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, codes, begins, hashes = phrase_hashes(batch)
            first, size, key = [], [], []
            for n in range(1, LONGEST + 1 if extended else LONGEST):
                at = begins[n - 1]
                if n == 1 and earlier:
                    continue
                if n > 1 and extended:
                    parts = hashes[n - 2][at], hashes[n - 2][at + 1]
                    known = lambda bits: may_hold(bits.value, parts[0]) & may_hold(bits.value, parts[1])
                    at = at[reduce(lambda new, bits: new & ~known(bits), earlier, known(extended))]
                first.append(at)
                size.append(np.full(len(at), n))
                key.append(hashes[n - 1][at])
            first, size, key = (np.concatenate(x) for x in (first, size, key))
            _, one, counts = np.unique(key, return_index=True, return_counts=True)
            first, size, langs = first[one], size[one], batch.column("lang").dictionary_encode().dictionary
            columns = [langs.take(pa.array(codes[first])), spell(words, first, size), pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
            if extended and not earlier:
                total = np.bincount(codes, minlength=len(langs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), pa.string()), pa.array(total)], ["lang", "phrase", "n"])

    return count


def _hash_phrases(filters: list[Broadcast]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of phrases that none of the filters holds."""

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _, _, hashes = phrase_hashes(batch)
            keys = np.array(hashes)[np.diff(words.first) - 1, words.first[:-1]]
            for bits in filters:
                keys = keys[~may_hold(bits.value, keys)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["hash"])

    return hash_phrases


def _n_words(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to three words that occurs ``min_count`` times in a language: lang, phrase, n.

    ``docs`` has the columns lang and text without nulls.  Rows with a null phrase
    hold the number of all words of each language.
    """

    def counted(rows: DataFrame, extended: Broadcast | None, earlier: list[Broadcast], least: int) -> DataFrame:
        counts = rows.mapInArrow(_count(extended, earlier), COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return keep(counts.where((F.col("n") >= least) | F.col("phrase").isNull()), "phrases")

    def hashes(phrases: DataFrame, filters: list[Broadcast]) -> DataFrame:
        parts = phrases.where(_n_words("phrase") < LONGEST).select("lang", F.col("phrase").alias("text"))
        return parts.mapInArrow(_hash_phrases(filters), "hash long")

    proposed = counted(docs.sample(SAMPLE_SHARE, seed=1), None, [], SAMPLE_COUNT)
    filters = [hash_filter(hashes(proposed, []), "hash")]
    found = latest = counted(docs, filters[0], [], min_count)
    while not hashes(latest.where("phrase is not null"), filters).isEmpty():  # part of the border is frequent
        bits = hash_filter(hashes(found.where("phrase is not null"), []), "hash")
        latest = counted(docs, bits, filters, min_count)
        filters.append(bits)
        found = found.unionByName(latest)
    return found


def _counts_of(parts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``parts`` with the number of occurrences of each ``part``.

    A common word is part of a great many phrases.  The few phrases that make up a
    good share of all words are joined everywhere; any other part has too few
    phrases to burden a task.
    """
    total = phrases.where("phrase is null").agg(F.sum("n")).first()[0] or 0
    counts = phrases.where("phrase is not null").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    is_heavy = F.col("part_n") * HEAVY_PART > total
    known = parts.join(F.broadcast(counts.where(is_heavy)), ["lang", "part"], "left")
    rest = known.where("part_n is null").drop("part_n").join(counts.where(~is_heavy), ["lang", "part"])
    return known.where("part_n is not null").unionByName(rest)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, nested_percent: int = NESTED_PERCENT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The phrases of two or three words that stick together most, per language.

    Texts are cut into pieces at line breaks and ``. , ; : ! ?`` and into words at
    blanks; A-Z count as a-z.  A phrase with a occurrences, at least ``min_count``,
    is cut into two parts with l and r occurrences; its score is a * a / (l * r) in
    millionths, rounded down, at the cut that makes it lowest (the first of
    equals).  A phrase is left out if a longer one with at least ``nested_percent``
    of its occurrences holds it.  A null lang is ``und``; null and empty texts have no
    words; repeated rows count each; an empty table gives no rows.

    Result: lang, rank, phrase, a, l, r, n (all words of the language) and score, by
    falling score, falling a and phrase, down to rank ``per_language``.
    """
    docs = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    phrases = frequent_phrases(docs, min_count)

    words = F.split("phrase", " ")
    run = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    longer = phrases.where(_n_words("phrase") > 1).select("lang", "phrase", "n", words.alias("words"), F.size(words).alias("size"))
    inner = longer.where("size > 2").select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "n", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select("lang", run(F.col("start"), F.col("length")).alias("phrase"), F.lit(None).cast("long").alias("a"), F.col("n").alias("longer"))
    both = longer.select("lang", "phrase", F.col("n").alias("a"), F.lit(None).cast("long").alias("longer")).unionByName(inner)
    candidates = both.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
    candidates = candidates.where(f"longer is null or 100 * longer < {nested_percent} * a").select("lang", "phrase", "a", words.alias("words"))

    cuts = F.sequence(F.lit(1), F.size("words") - 1)
    left = lambda k: run(F.lit(1), k)
    right = lambda k: run(k + 1, F.size("words") - k)
    parts = candidates.select("lang", "phrase", "a", F.explode(F.array_distinct(F.flatten(F.transform(cuts, lambda k: F.array(left(k), right(k)))))).alias("part"))
    counts = _counts_of(parts, phrases).groupBy("lang", "phrase", "a").agg(F.map_from_entries(F.collect_set(F.struct("part", "part_n"))).alias("counts"))

    exact = lambda x: x.cast("decimal(38,0)")
    of = lambda part: F.element_at("counts", part)
    squared = exact(F.col("a")) * exact(F.col("a")) * F.lit(1_000_000).cast("decimal(7,0)")
    quotient = lambda l, r: F.call_function("div", squared, exact(l) * exact(r))
    scored = counts.withColumn("words", words).withColumn(
        "cut", F.array_min(F.transform(cuts, lambda k: F.struct(quotient(of(left(k)), of(right(k))).alias("score"), k.alias("k"), of(left(k)).alias("l"), of(right(k)).alias("r"))))
    )
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))  # no task ranks a whole language
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= per_language)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= per_language)
    totals = phrases.where("phrase is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the table ``documents``."""
    return collocations(read(spark, tables_dir, "documents"))
