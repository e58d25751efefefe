"""Text quality by positive-unlabelled learning.

Only documents known to be good are trusted; everything else is unlabelled web
text, good and bad mixed.  A small network is fitted to the risk that the good
ones, the mix and the estimated share of good text in it imply.  The part of
that risk that stands for bad text can't be negative in truth, so the fit may
not push it below zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.labelled import FIT_DOCUMENTS, fit_logistic, held_out, labelled_texts, sigmoid
from candlewright.llm.tables import read, text_rows
from candlewright.llm.words import Words, runs_of, slices, split_words

HIDDEN = 24
STEPS = 600
THRESHOLD = 0.3

_CODES = np.arange(256)
_CLASSES = [
    (_CODES >= 65) & (_CODES <= 90),  # upper case
    (_CODES >= 48) & (_CODES <= 57),  # digits
    np.isin(_CODES, list(b".,;:?'\"-()")),  # ordinary punctuation
    np.isin(_CODES, list(b"!")),
    np.isin(_CODES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),  # symbols
    np.isin(_CODES, list(b"\n\r")),
    _CODES == 32,
    _CODES >= 128,  # parts of characters beyond ASCII
]


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.float64)][bounds])


def _distinct(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    return np.bincount(t[np.r_[True, (h[1:] != h[:-1]) | (t[1:] != t[:-1])][: len(t)]], minlength=n)


def text_features(words: Words) -> np.ndarray:
    """Length, kinds of characters, word lengths and repetition of every text, one row each."""
    n = len(words.offsets) - 1
    size, count = np.maximum(np.diff(words.offsets), 1), np.diff(words.first)
    some = np.maximum(count, 1)
    length = words.end - words.start
    again = np.zeros(len(words.hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    ratios = [_per_text(c[words.data], words.offsets) / size for c in _CLASSES]
    return np.column_stack([
        np.log1p(count),
        *(np.sqrt(r) for r in ratios),
        _per_text(length, words.first) / some / 10,
        _per_text(length <= 3, words.first) / some,
        _per_text(length >= 12, words.first) / some,
        _per_text(again, words.first) / some,
        _distinct(words.hashes, words.text, n) / some,
        _distinct(runs_of(words.hashes, 3), words.text, n) / some if len(words.hashes) else np.zeros(n),
        count == 0,
    ])


def forward(model: Model, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Standardised features, hidden layer and log-odds of being good."""
    x = np.clip((x - model.mean) / model.scale, -8, 8)
    a, b, c, d = model.layers
    hidden = np.tanh(x @ a + b)
    return x, hidden, hidden @ c + d


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in the mix.

    Where only good texts lie, they are as many times denser among themselves as
    in the mix as the share's inverse; that density ratio comes from telling the
    two samples apart.
    """
    x, y = np.vstack([good, mixed]), np.r_[np.ones(len(good)), np.zeros(len(mixed))]
    x = np.clip((x - x.mean(0)) / (x.std(0) + 1e-6), -8, 8)
    w = fit_logistic(np.column_stack([x, x * x]), y)
    own = np.column_stack([x, x * x])[: len(good)]
    ratio = np.exp(own @ w[:-1] + w[-1]) * len(mixed) / len(good)
    return float(np.clip(1 / np.quantile(ratio, 0.75), 0.05, 0.95))


def fit_network(good: np.ndarray, mixed: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk with logistic loss by Adam steps over all rows."""
    both, rng = np.vstack([good, mixed]), np.random.default_rng(0)
    width = both.shape[1]
    layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    model = Model(both.mean(0), both.std(0) + 1e-3, tuple(layers))
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    is_good = np.arange(len(both)) < len(good)
    for step in range(1, STEPS + 1):
        x, hidden, z = forward(model, both)
        p = sigmoid(z)
        as_bad = np.logaddexp(0, z)  # loss of a text when it is taken for a bad one
        bad_risk = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
        # Slope of the risk by log-odds; where the bad part has sunk below zero, climb back out of it.
        of_bad = np.where(is_good, -prior * p / len(good), p / len(mixed))
        slope = of_bad + np.where(is_good, prior * (p - 1) / len(good), 0) if bad_risk >= 0 else -of_bad
        back = np.outer(slope, model.layers[2]) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ slope + 1e-4 * layers[2], slope.sum()]
        for i, g in enumerate(slopes):
            first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        model = model._replace(layers=tuple(layers))
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        x = text_features(split_words(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64()))], ["features"])


def _features(texts: DataFrame) -> np.ndarray:
    """Features of a bounded sample, brought to the driver."""
    found = texts.select("text").mapInArrow(_measure, "features array<double>").toPandas()["features"]
    return np.array(found.tolist())


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit on at most FIT_DOCUMENTS trusted and as many unlabelled documents, none of them held out."""
    good = _features(labelled_texts(docs, labels, "quality").where("label = 1"))
    ids = text_rows(docs).select("doc_id").where(~held_out(F.col("doc_id")))
    ids = ids.orderBy(F.xxhash64(F.lit("unlabelled"), "doc_id"), "doc_id").limit(FIT_DOCUMENTS).distinct()
    mixed = _features(text_rows(docs).join(F.broadcast(ids), "doc_id"))
    return fit_network(good, mixed, class_prior(good, mixed)) if len(good) and len(mixed) else None


def _score(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = text_features(split_words(batch.column("text")))
            p = sigmoid(forward(shared.value, x)[2]) if shared.value else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document row is good text: doc_id, score.

    Texts without words, null ones too, are scored by their features like any
    other.  Only labels of 1 are used.  Without any, every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    return text_rows(docs).mapInArrow(_score(shared), "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of the table ``documents``, learned from the good ones of the table ``labels``."""
    scored = score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
