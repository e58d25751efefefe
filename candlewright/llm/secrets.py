"""Credentials in text: fixed patterns, and a conditional random field that generalises them.

The patterns find assignments to password-like names, access key ids and long
hexadecimal runs.  What they find in a sample teaches a linear-chain
conditional random field how secrets look and what stands around them.  It
tags every word as the beginning of a secret, its inside or outside, which
also finds secrets that no pattern describes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.tables import map_rows, read, text_rows
from candlewright.llm.words import Words, slices, split_words, text_bytes

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_CHARACTERS = 12
KINDS = ("assign", "access", "hex", "tagged")
"""Order of spans that begin at the same place; the tagger's come last."""

FIT_DOCUMENTS = 20_000
"""Documents whose pattern matches teach the tagger: those with the smallest hashes of doc_id."""
FIT_STRETCHES = 8_000
"""Different stretches of words that the tagger is fitted on, up to half of them with secrets."""
STRETCH = 9
NEIGHBOUR_BUCKETS = 1024
OUTSIDE, BEGIN, INSIDE = range(3)

_HEX_BYTES, _ASSIGNS, _QUOTES, _SPACES = (np.isin(np.arange(256), list(x)) for x in (b"0123456789abcdef", b"=:", b"\"'", b" \t\r\n"))

SPANS = "spans array<struct<start:int,end:int,kind:string>>"


def pattern_spans(text: str, may_hold_hex: bool = True) -> list[tuple[int, int, str]]:
    """Matches of the fixed patterns as (start, end, kind), in order."""
    found, low = [], text.lower()
    if any(name in low for name in ("passw", "secret", "token", "api")):
        found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_CHARACTERS]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    if may_hold_hex:
        found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def all_pattern_spans(texts: pa.Array) -> list[list[tuple[int, int, str]]]:
    """The same for many texts; one pass over all bytes finds the few texts with a long hexadecimal run."""
    data, offsets = text_bytes(texts)
    edges = np.flatnonzero(np.diff(np.r_[False, _HEX_BYTES[data], False]))
    long = edges[::2][edges[1::2] - edges[::2] >= 16]
    ends = edges[1::2][edges[1::2] - edges[::2] >= 16]
    held = np.zeros(len(texts) + 1, np.int64)  # a run may touch several texts: mark them all, the pattern decides
    np.add.at(held, np.searchsorted(offsets, long, side="right") - 1, 1)
    np.add.at(held, np.minimum(np.searchsorted(offsets, ends, side="left"), len(texts)), -1)
    return [pattern_spans(text or "", bool(h)) for text, h in zip(texts.to_pylist(), np.cumsum(held))]


class Tagger(NamedTuple):
    """Scores of the three tags: by feature, by the two words before, and by the tag before."""

    shape: np.ndarray
    nearby: np.ndarray
    follow: np.ndarray


def token_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shape, surroundings and document of every word, and buckets of the two words before it."""
    data, start, end = words.data, words.start, words.end
    n = len(start)

    def share(of: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(of, dtype=np.int32)]
        return (sums[end] - sums[start]) / np.maximum(end - start, 1)

    def between(codes: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(codes[data], dtype=np.int32)]
        before = np.maximum(np.r_[0, end[:-1]][:n], words.offsets[words.text])
        return sums[start] > sums[before]

    digit, upper, lower = (data >= 48) & (data <= 57), (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digits, uppers, lowers = share(digit), share(upper), share(lower)
    turns = share(np.r_[False, digit[1:] != digit[:-1]][: len(data)])
    size = end - start
    after = data[np.minimum(end, max(len(data) - 1, 0))] if n else data[:0]
    per_text = np.maximum(np.diff(words.offsets), 1)
    density = lambda of: np.sqrt(np.diff(np.r_[0, np.cumsum(of, dtype=np.int64)][words.offsets]) / per_text)[words.text]
    x = np.column_stack([
        np.ones(n), size <= 3, (size > 3) & (size < 8), (size >= 12), size >= 16, size >= 24, size >= 36,
        digits, digits == 1, (digits > 0) & (digits < 1), uppers, (uppers > 0) & (lowers > 0) & (digits > 0), turns, digits + uppers + lowers < 1,
        between(_ASSIGNS), between(_QUOTES), between(_SPACES), _QUOTES[after],
        density(digit), density(data == 61),
    ]).astype(np.float32)
    buckets = (words.hashes & np.uint64(NEIGHBOUR_BUCKETS - 2)).astype(np.int64) + 1  # 0: no word there
    near = np.zeros((n, 2), np.int64)
    for k in (1, 2):
        same = np.flatnonzero(words.text[k:] == words.text[: n - k]) + k if n > k else np.zeros(0, np.int64)
        near[same, k - 1] = buckets[same - k]
    return x, near


def tag_scores(model: Tagger, x: np.ndarray, near: np.ndarray) -> np.ndarray:
    return x @ model.shape + model.nearby[0][near[..., 0]] + model.nearby[1][near[..., 1]]


def fit_tagger(x: np.ndarray, near: np.ndarray, tags: np.ndarray, steps: int = 250) -> Tagger:
    """Maximise the likelihood of the tags of stretches of equal length; forward and backward sums over all at once."""
    n, length, width = x.shape
    params = [np.zeros((width, 3)), np.zeros((2, NEIGHBOUR_BUCKETS, 3)), np.zeros((3, 3))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    truth = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    total = lambda z, axis: (top := z.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(z - top).sum(axis))
    for step in range(1, steps + 1):
        model = Tagger(*params)
        u = tag_scores(model, x, near)
        ahead, back = np.zeros_like(u), np.zeros_like(u)
        ahead[:, 0] = u[:, 0]
        for t in range(1, length):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + model.follow, 1) + u[:, t]
            back[:, -1 - t] = total((back[:, -t] + u[:, -t])[:, None, :] + model.follow, 2)
        all_ways = total(ahead[:, -1], 1)[:, None, None]
        miss = np.exp(ahead + back - all_ways) - truth
        both = np.exp(ahead[:, :-1, :, None] + model.follow + (u + back)[:, 1:, None, :] - all_ways[..., None]).sum((0, 1))
        slopes = [np.tensordot(x, miss, ([0, 1], [0, 1])), np.zeros_like(params[1]), both - pairs]
        for k in (0, 1):
            for tag in range(3):
                slopes[1][k, :, tag] = np.bincount(near[..., k].ravel(), miss[..., tag].ravel(), NEIGHBOUR_BUCKETS)
        for i, g in enumerate(slopes):
            g = (g + 1.0 * params[i]) / n
            first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.99 * second[i] + 0.01 * g * g
            params[i] = params[i] - 0.1 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-6)
    return Tagger(*params)


def best_tags(scores: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Viterbi: the likeliest tags of one run of words between two that are outside for certain."""
    best, back = scores[0] + follow[OUTSIDE], []
    for own in scores[1:]:
        ways = best[:, None] + follow
        back.append(ways.argmax(0))
        best = ways.max(0) + own
    tags = [int((best + follow[:, OUTSIDE]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return np.array(tags[::-1])


def tag_words(model: Tagger, words: Words) -> np.ndarray:
    """The likeliest tag of every word.

    Where "outside" leads by more than any neighbours could make up for, it is
    part of every best path; only the runs between such words need a search.
    """
    tags = np.zeros(len(words.hashes), np.int8)
    if not len(tags):
        return tags
    scores = tag_scores(model, *token_features(words))
    gain = model.follow - model.follow[:, :1], model.follow - model.follow[:1]
    swing = gain[0].max(axis=0) + gain[1].max(axis=1)  # per tag, the most that a tag before and one after can add
    open_ = np.flatnonzero((scores[:, 1:] + swing[1:]).max(axis=1) >= scores[:, OUTSIDE])
    breaks = np.flatnonzero((np.diff(open_) > 1) | (np.diff(words.text[open_]) > 0)) + 1
    for run in np.split(open_, breaks) if len(open_) else ():
        tags[run] = best_tags(scores[run], model.follow)
    return tags


def tagged_spans(model: Tagger, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Secrets by the tags: text, first and last character (in characters of the text, end exclusive)."""
    tags = tag_words(model, words)
    spaces = np.r_[0, np.cumsum(_SPACES[words.data])]
    joined = np.zeros(len(tags), bool)
    joined[1:] = (tags[1:] == INSIDE) & (tags[:-1] != OUTSIDE) & (words.text[1:] == words.text[:-1])
    joined[1:] &= spaces[words.start[1:]] == spaces[words.end[:-1]]
    begin = np.flatnonzero((tags != OUTSIDE) & ~joined)
    last = np.r_[np.flatnonzero(~joined)[1:], len(tags)][np.searchsorted(np.flatnonzero(~joined), begin)] - 1
    characters = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    text = words.text[begin]
    offset = characters[words.offsets[text]]
    return text, characters[words.start[begin]] - offset, characters[words.end[last]] - offset


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of nine words around pattern matches, other words with digits, long words and some others, with their tags."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        if len(words.hashes) < STRETCH:
            continue
        x, near = token_features(words)
        characters = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
        begin = characters[words.start]
        tags = np.zeros(len(begin), np.int64)
        found = all_pattern_spans(batch.column("text"))
        for i, text in enumerate(batch.column("text").to_pylist()):
            for start, end, kind in found[i]:
                if kind == "assign":  # the value, not the name before it
                    match = ASSIGN.match(text, start)
                    start = match.start(2)
                offset = characters[words.offsets[i]]
                a, b = np.searchsorted(begin, [start + offset, end + offset])
                tags[a:b] = INSIDE
                tags[a : min(a + 1, b)] = BEGIN
        digits = np.flatnonzero((x[:, 7] > 0) & (tags == OUTSIDE))
        long = np.flatnonzero((x[:, 3] > 0) & (tags == OUTSIDE))
        plain = np.arange(STRETCH, len(tags), 997)
        centre = np.concatenate([np.flatnonzero(tags == BEGIN), digits, long, plain])
        at = np.clip(centre - STRETCH // 2, 0, len(tags) - STRETCH)
        at = at[words.text[at] == words.text[at + STRETCH - 1]][:, None] + np.arange(STRETCH)
        rows = [{"x": x[a].ravel().tolist(), "near": near[a].ravel().tolist(), "tags": tags[a].tolist()} for a in at]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("x", pa.list_(pa.float32())), ("near", pa.list_(pa.int64())), ("tags", pa.list_(pa.int64()))]))


def fit(docs: DataFrame) -> Tagger | None:
    """Fit the tagger on pattern matches in a bounded sample; without any match there is nothing to learn."""
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS).distinct()
    found = docs.join(F.broadcast(ids), "doc_id").select("text").mapInArrow(_stretches, "x array<float>, near array<long>, tags array<long>")
    secret = F.exists("tags", lambda t: t > 0)
    parts = [found.where(keep).distinct().orderBy(F.xxhash64("near", "tags")).limit(FIT_STRETCHES // 2) for keep in (secret, ~secret)]
    rows = parts[0].unionByName(parts[1]).toPandas()
    if not len(rows) or not any(any(t) for t in rows["tags"]):
        return None
    shape = (len(rows), STRETCH, -1)
    return fit_tagger(*(np.stack(rows[c].to_list()).reshape(shape) for c in ("x", "near")), np.stack(rows["tags"].to_list()))


def all_spans(texts: pa.Array, model: Tagger | None) -> list[list[tuple[int, int, str]]]:
    """Pattern matches of every text and, as kind "tagged", secrets by the tagger that touch none of them."""
    spans = all_pattern_spans(texts)
    if model is not None:
        for i, start, end in zip(*(x.tolist() for x in tagged_spans(model, split_words(texts)))):
            if all(end <= a or b <= start for a, b, _ in spans[i]):
                spans[i].append((start, end, "tagged"))
    return [sorted(s, key=lambda x: (x[0], KINDS.index(x[2]))) for s in spans]


def _find(shared) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in all_spans(batch.column("text"), shared.value)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return find


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document row: doc_id and spans (start, end exclusive, in characters; kind).

    Pattern matches are always kept; the tagger adds spans that touch none of
    them, as kind "tagged".  Null text is empty.
    """
    docs = text_rows(docs)
    return docs.mapInArrow(_find(docs.sparkSession.sparkContext.broadcast(fit(docs))), f"doc_id long, {SPANS}")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents, in their own columns, with every secret replaced by ``mark`` and n_chars, if there, to match.

    All rows stay, repeated ones included.  Null and empty texts stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(text_rows(docs)))

    def redact(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        columns = dict(zip(batch.schema.names, batch.columns))
        sizes = columns["n_chars"].to_pylist() if "n_chars" in columns else None
        for i, spans in enumerate(all_spans(batch.column("text"), shared.value)):
            parts, done = [], 0
            for start, end, _ in spans:  # in order of start; some overlap
                if start >= done:
                    parts += [texts[i][done:start], mark]
                done = max(done, end)
            if spans:
                texts[i] = "".join([*parts, texts[i][done:]])
                if sizes:
                    sizes[i] = len(texts[i])
        columns["text"] = pa.array(texts, columns["text"].type)
        if sizes:
            columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return map_rows(docs, redact)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document of the table ``documents``: counts by pattern, all spans, and a digest of the patterns' spans."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
