"""Vectors, page text and the learned classifiers."""

from __future__ import annotations

import random
import zlib

import numpy as np

from candlewright.llm import quality, toxicity, vector_links
from candlewright.llm.pages import extract_text, visible_text
from tests.llm.test_texts import prose


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0.1, 0.25, 0.4)] + [centres[0].tolist()] * 40
    rows += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 4, [2.0] * 4, []]
    ok = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    linked = np.zeros((len(rows), len(rows)), bool)
    for i in ok:
        for j in ok:
            if i != j and len(rows[i]) == len(rows[j]):
                a, b = np.array(rows[i]), np.array(rows[j])
                linked[i, j] = a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.9
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(axis=1))
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = sorted(vector_links.link_vectors(frame).collect())
    assert [tuple(r) for r in got] == [(i, int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(rows))]
    assert vector_links.link_vectors(frame.limit(0)).count() == 0


def test_stretches_that_are_far_apart_are_skipped_without_loss():
    rng = np.random.default_rng(4)
    rows = vector_links.unit(np.repeat(rng.normal(size=(40, 8)), 40, axis=0) + rng.normal(size=(1600, 8)) * 0.05)
    at = vector_links.places_of(rows, vector_links.principal_axes(rows))
    found = [p for x, y in vector_links.join_stretches(rows, rows, at, at, True, 0.9) for p in zip(x, y)]
    x, y = np.nonzero(np.tril(rows @ rows.T >= 0.9, -1))
    assert sorted(found) == sorted(zip(x, y))


def test_page_layout(spark):
    page = """<!doctype html><head><title>no</title></head><body><h1>Title &amp; more</h1>intro <b>bold</b>text<p>One<p>Two<br>three
      <ul><li>a<li>b<ul><li>b1</ul></ul><ol><li>x<li>y</ol><table><tr><th>Name<th>Amount<tr><td>Apple<td>12</table>
      <div hidden>no</div><script>"<p>no</p>"</script><!-- no --><span>1 < 2</span>"""
    want = "Title & more\n\nintro boldtext\n\nOne\n\nTwo\nthree\n\n* a\n* b\n  * b1\n\n1. x\n2. y\n\nName   Amount\nApple  12\n\n1 < 2"
    assert visible_text(page) == want
    odd = [None, "", "<", "<p", "</p>", "<div>" * 3000 + "deep", "<a " * 3000, "<table><tr><td>x" * 200, "<!-- open", '<a title="open>x']
    rows = spark.createDataFrame([(i, None, p) for i, p in enumerate([page, *odd])], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(rows).collect()}
    assert got[0] == want and got[1] == got[2] == "" and got[6] == "deep" and len(got) == len(odd) + 1


def test_preformatted_text_keeps_its_white_space():
    page = "<p>Code:<pre>\n<span>def</span> <span>foo</span>():\n<span>    return 1</span>\n\n<i>x</i><br><ul><li>y</ul></pre><p>end"
    assert visible_text(page) == "Code:\n\ndef foo():\n    return 1\n\nx\n\n* y\n\nend"
    assert visible_text("<pre>a\n</pre>b") == "a\n\nb"


def test_formulas_drawings_and_form_fields_are_visible():
    page = """<p>Let <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></semantics></math> hold.
      <p>Size <select><option>S<option selected>M<option>L</select> or <select><optgroup label=a><option>one<option>two</select>!
      <p>Note: <textarea>\nfirst  line\n second &amp; last</textarea>
      <svg><title>no</title><desc>no</desc><defs><text>no</text></defs><defs/><path d="M0 0"/><text>North</text><text>South</text></svg>"""
    assert visible_text(page) == "Let x=2 hold.\n\nSize M or one !\n\nNote: first  line\n second & last\nNorth\nSouth"


def test_segments_are_maximal():
    scores = [4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]  # a textbook sequence with three maximal segments
    at = [i for i, s in enumerate(scores) if s > 0]
    wear = [sum(scores[a + 1 : b]) for a, b in zip([-1, *at], at)]
    assert toxicity.maximal_segments(at, [scores[i] for i in at], wear) == [(0, 0, 4), (2, 2, 3), (4, 10, 7)]


def test_classifiers_on_held_out_documents(spark):
    # Made-up texts: some hold words that only toxic ones use, some are shouted repeats.
    rng, rows, labels = random.Random(6), [], []
    for i in range(1500):
        bad, junk = i % 5 == 0, i % 7 == 0
        text = prose(rng, rng.randint(40, 120)).split()
        for _ in range(4 * bad):
            text.insert(rng.randrange(len(text)), rng.choice(["zzvile", "zzfoul", "zzrotten"]))
        rows.append((i, "!! ".join(text[:9] * 8).upper() if junk and not bad else " ".join(text)))
        labels.append((i, int(not junk or bad), int(bad)))
    docs = spark.createDataFrame(rows + [(5000, None), (5001, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, column, threshold in ((toxicity.score_toxicity, "toxic", 0.5), (quality.score_quality, "quality", 0.3)):
        got = {r["doc_id"]: r["score"] for r in score(docs, marks).collect()}
        right = [(got[r["doc_id"]] >= threshold) == (r[column] == 1) for r in marks.collect() if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
        assert np.mean(right) > 0.95 and 0 <= got[5000] <= 1 and abs(got[5000] - got[5001]) < 1e-9
        assert score(docs, marks.limit(0)).where("score between 0 and 1").count() == docs.count()
