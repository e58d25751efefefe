"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from candlewright.llm import phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(rows, min_count, nested, top):
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= nested * f[q]}
        rows = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, so that many phrases repeat, and odd ones."""
    rng = random.Random(3)
    common = ["New", "york", "the", "of", "é", "Ünï", "x-1", "a", "b", "c"]
    text = lambda n: "".join(rng.choice(common) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(n))
    odd = [(None, text(50)), ("de", None), ("de", ""), ("fr", " .,\t"), ("en", "same " * 4000), ("en", "w" * 50000), ("en", "q.q"), ("", "no name " * 12)]
    return [(rng.choice(["en", "en", "de", None]), text(rng.randint(1, 120))) for _ in range(150)] + [("en", "new york city")] * 11 + odd


SCHEMA = "lang string, text string, n int, phrase string, part string"


@pytest.mark.parametrize("share", [0.5, 0.0])
def test_equals_a_plain_count_whatever_the_sample_proposes(spark, rows, monkeypatch, share):
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
    docs = spark.createDataFrame([(*row, 1, "x", "y") for row in rows], SCHEMA)
    got = phrases.collocations(docs, per_language=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_collocations(rows, 10, 50, 40)
    assert len(want) > 60 and sorted(map(tuple, got.collect())) == want


def test_common_parts_and_others_are_counted_alike(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*row, 1, "x", "y") for row in rows], SCHEMA)
    monkeypatch.setattr(phrases, "HEAVY_PART", 20)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=3).collect())) == plain_collocations(rows, 3, 50, 2000)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_registered_job(spark, rows, tmp_path):
    spark.createDataFrame(rows, "lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, phrases.document_collocations(spark, str(tmp_path)).collect())) == plain_collocations(rows, 10, 50, 2000)
