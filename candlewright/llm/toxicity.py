"""Toxic passages as maximum-scoring segments of token log-odds.

How much likelier a word is in toxic documents than in others is estimated
with a Dirichlet prior that holds rare words near zero.  In a text, words that
speak for toxicity add to a passage and all others wear it down; one linear
scan finds every passage that no extension or cut would raise.  Extreme-value
statistics tell which of them a harmless text of that length would not show.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.labelled import fit_logistic, held_out, labelled_texts, sigmoid
from candlewright.llm.tables import keep, map_rows, read, text_rows
from candlewright.llm.words import Words, beginnings, slices, split_words

BUCKETS = 1 << 18
"""Words are told apart by this many hash buckets, so the model's size does not depend on the vocabulary."""
BEGINNINGS = (4, 5, 6, 7, 8)
"""A word also counts by its first bytes: inflected and compound forms of one stem are rare one by one."""
PRIOR_WORDS = 10_000.0
"""Weight of the prior, in words distributed like the whole sample."""
CERTAINTY = 2.0
"""Standard errors by which each word's log-odds are drawn towards zero."""
WEAR = 0.5
"""What every word takes off a passage's score."""
THRESHOLD = 0.5

PASSAGES = "passages array<struct<start:int,end:int,score:double>>"


class Model(NamedTuple):
    odds: np.ndarray
    decay: float
    level: float
    weights: np.ndarray


def log_odds(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Score of each bucket from the numbers of documents that hold its words."""
    total = toxic + other
    prior = PRIOR_WORDS * (total + 0.01) / (total + 0.01).sum()
    a, b = toxic + prior, other + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    error = np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - CERTAINTY * error, 0)


def tokens(words: Words) -> np.ndarray:
    """Buckets of every word and of its beginnings, a row each."""
    hashes = np.stack([words.hashes, *beginnings(words, BEGINNINGS)])
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def word_scores(words: Words, odds: np.ndarray) -> np.ndarray:
    """Log-odds of every word: those of whichever of its tokens says most."""
    each = odds[tokens(words)]
    return np.take_along_axis(each, np.abs(each).argmax(axis=0)[None, :], axis=0)[0]


def decay_rate(scores: np.ndarray, chance: np.ndarray) -> float:
    """The rate at which high segment scores grow rare in harmless text: the positive root of E[exp(rate * score)] = 1."""
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if (chance * np.exp(np.minimum(middle * scores, 500))).sum() > 1 else (middle, high)
    return high


def maximal_segments(at: list[int], gains: list[float], wear: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence, in linear time.

    ``at`` are the positions with positive scores ``gains``; ``wear`` is the sum
    of everything between the previous such position and this one.
    """
    # First, last, running sum before and after, and the nearest earlier segment with a lower sum before it:
    # following these links instead of every segment keeps the scan linear.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for place, gain, loss in zip(at, gains, wear):
        total += loss
        first, before, after = place, total, total + gain
        total = after
        below = len(found) - 1
        while True:
            while below >= 0 and found[below][2] >= before:
                below = found[below][4]
            if below < 0 or found[below][3] >= after:
                break
            first, _, before, _, lower = found[below]
            del found[below:]
            below = lower
        found.append((first, place, before, after, below))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def features(evidence: np.ndarray, level: float) -> np.ndarray:
    """From each text's best passage, log length and sum of passages: how strong, how surprising, how much in all."""
    best, length, total = evidence.T
    return np.column_stack([best, np.maximum(best - level - length, 0), np.log1p(total)])


def calibrate(model: Model, evidence: np.ndarray, toxic: np.ndarray) -> Model:
    """Set the level of chance passages from harmless texts (their best scores follow a Gumbel law), then the final weights."""
    harmless = evidence[toxic == 0]
    level = np.log(max(len(harmless), 1) / max(np.exp(harmless[:, 1] - harmless[:, 0]).sum(), 1.0))
    return model._replace(level=level, weights=fit_logistic(features(evidence, level), toxic))


def find_passages(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Score, evidence and toxic passages of every text."""
    words = split_words(texts)
    scores = word_scores(words, model.odds) - WEAR
    sums = np.r_[0.0, np.cumsum(scores)]
    hot = np.flatnonzero(scores > 0)
    bounds = np.searchsorted(hot, words.first)
    n = np.diff(words.first)
    passages, evidence = [], np.column_stack([np.zeros(len(n)), np.log(np.maximum(n, 1)), np.zeros(len(n))])
    for i in np.flatnonzero(np.diff(bounds)):
        at, begin = hot[bounds[i] : bounds[i + 1]], words.first[i]
        wear = sums[at] - sums[np.r_[begin, at[:-1] + 1]]
        found = maximal_segments((at - begin).tolist(), scores[at].tolist(), wear.tolist())
        bar = model.level + np.log(n[i])  # what the best passage of a harmless text of n words reaches
        evidence[i, 0], evidence[i, 2] = (model.decay * f(x[2] for x in found) for f in (max, sum))
        passages += [(i, a, b + 1, s) for a, b, s in found if model.decay * s > bar]
    text, *fields = zip(*passages) if passages else ((), (), (), ())
    fields = [pa.array(f, t) for f, t in zip(fields, (pa.int32(), pa.int32(), pa.float64()))]
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(n) + 1)), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "end", "score"])
    )
    return sigmoid(features(evidence, model.level) @ model.weights[:-1] + model.weights[-1]), evidence, spans


def _scan(shared, column: str) -> Callable:
    """Score, evidence and passages of every text beside another column."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score, evidence, spans = find_passages(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(column), pa.array(score), pa.array(evidence.tolist(), pa.list_(pa.float64())), spans],
                [column, "score", "evidence", "passages"],
            )

    return scan


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold words of each bucket."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        pairs = np.unique(words.text * BUCKETS + tokens(words))
        label = batch.column("label").to_numpy()[pairs // BUCKETS]
        for k in (0, 1):
            counts[k] += np.bincount(pairs[label == k] % BUCKETS, minlength=BUCKETS)
    at = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0][at]), pa.array(counts[1][at])], ["bucket", "other", "toxic"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn word scores from two thirds of the labelled documents and the weight of the evidence from the rest."""
    sample = keep(labelled_texts(docs, labels, "toxic"), "labelled")
    third = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(3)) == 0
    counts = sample.where(~third).select("text", "label").mapInArrow(_count, "bucket long, other long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow()
    other, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    other[counts.column("bucket").to_numpy()] = counts.column("other").to_numpy()
    toxic[counts.column("bucket").to_numpy()] = counts.column("toxic").to_numpy()
    odds = log_odds(toxic, other)
    decay = decay_rate(odds - WEAR, (other + 0.01) / (other + 0.01).sum())
    model = Model(odds.astype(np.float32), decay, 0.0, np.zeros(4))
    rest = sample.where(third).select("label", "text").mapInArrow(
        _scan(docs.sparkSession.sparkContext.broadcast(model), "label"), f"label int, score double, evidence array<double>, {PASSAGES}"
    )
    rest = rest.select("label", "evidence").toPandas()
    return calibrate(model, np.array(rest["evidence"].tolist()).reshape(-1, 3), rest["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document row: doc_id, score (0 to 1) and passages (word positions, end exclusive).

    Texts without words, null ones too, score like harmless ones.  Labels other
    than 0 and 1 are ignored; of repeated labels the higher counts; without any
    labels every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    return text_rows(docs).mapInArrow(_scan(shared, "doc_id"), f"doc_id long, score double, evidence array<double>, {PASSAGES}").drop("evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, in their own columns.

    Null text is judged as empty text and repeated rows share their fate.
    Without usable labels nothing is dropped; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    harmless = lambda batch: find_passages(batch.column("text"), shared.value)[0] < THRESHOLD + 1e-9  # 0.5: nothing was learned
    return map_rows(docs, lambda batch: batch.filter(pa.array(harmless(batch))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of the table ``documents``, learned from the table ``labels``."""
    scored = score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "passages")
