"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII; A-Z count as a-z.  Python code per word would dominate every job that
reads whole texts, so hashes and positions are computed for a whole slice of
texts with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
"""Text handled at once; bounds the memory of a Python worker.  A longer text is a slice of its own."""
ROW_BYTES = 1 << 10
"""What a row counts for beside its text, as jobs also hold something per row: a slice has at most 512 rows."""

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Words of n texts; ``first`` has n + 1 entries: text i owns words first[i] to first[i + 1]."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about SLICE_BYTES, never within a row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes + ROW_BYTES, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 offsets between them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, in_word: np.ndarray = _IN_WORD) -> Words:
    """Hash and locate every word of every text; start and end are byte positions in ``data``.

    ``in_word`` tells for each byte value whether it belongs to a word.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    opens[joints] = inside[1:-1][joints]  # words end where their text ends
    closes[joints - 1] = inside[1:-1][joints - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(_hash_runs(data, start, [end])[0], text, first, start, end, data, offsets)


def beginnings(words: Words, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the first bytes of every word, an array per size; a shorter word's is that of the word."""
    return _hash_runs(words.data, words.start, [np.minimum(words.start + n, words.end) for n in sizes])


def _hash_runs(data: np.ndarray, start: np.ndarray, ends: list[np.ndarray]) -> list[np.ndarray]:
    """Polynomial hash of each run of lower-cased bytes, from one running sum over all bytes."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(len(data), SLICE_BYTES) + 1
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=sums[1:])
    return [mix((sums[end] - sums[start]) * _powers[1][start] + (end - start).astype(np.uint64)) for end in ends]


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions wrap around and mean nothing."""
    out = np.full(len(hashes), n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + np.roll(hashes, -k)
    return mix(out)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words and the text of each; a shorter text that has words is one shingle."""
    last = words.first[words.text + 1]
    whole = np.arange(len(words.hashes)) + n <= last
    out, text = runs_of(words.hashes, n)[whole], words.text[whole]
    lengths = np.diff(words.first)
    short, extra = np.flatnonzero((lengths > 0) & (lengths < n)), []
    for i in short:
        extra.append(runs_of(words.hashes[words.first[i] : words.first[i + 1]], int(lengths[i]))[0])
    return np.concatenate([out, np.array(extra, np.uint64)]), np.concatenate([text, short])


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... counts[0] times, then the same for the next start."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)
