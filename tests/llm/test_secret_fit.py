"""What the tagger of secrets learns from."""

from __future__ import annotations

from candlewright.llm import secrets


def test_copies_of_a_document_teach_the_tagger_once(spark, monkeypatch):
    # The keys are made up for the test.
    line = "the words before it are plain and token = \"{}\" is followed by a few more plain words"
    texts = [line.format("0123456789abcdef" * 2)] * 50 + [line.format(f"{i:032x}") for i in range(1, 4)]
    seen = []
    monkeypatch.setattr(secrets, "fit_tagger", lambda x, near, tags: seen.extend(zip(x.tolist(), near.tolist(), tags.tolist())))
    secrets.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert seen and len({str(s) for s in seen}) == len(seen)


def test_redaction_keeps_every_row_and_texts_without_secrets(spark):
    # The token is made up for the test.
    rows = [(1, "token = abcdefghijkl1234 end", 28), (1, "token = abcdefghijkl1234 end", 28), (2, None, None), (3, "", 0), (None, "plain words", 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    redacted = sorted(map(tuple, secrets.redact_secrets(docs).collect()), key=str)
    assert redacted == sorted([(1, "[secret] end", 12)] * 2 + rows[2:], key=str)
    assert secrets.redact_secrets(docs.limit(0)).collect() == []
