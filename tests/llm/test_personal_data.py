"""Identifiers without a pattern of their own, found by the words before them."""

from __future__ import annotations

from candlewright.llm.personal_data import find_personal_data


def test_words_before_addresses_and_numbers_reveal_identifiers_of_other_forms(spark):
    # Addresses, numbers and account names are made up for the test.
    texts = [f"please contact user{i}@mail.example.com today" for i in range(20)]
    texts += [f"my phone: +1 555 010 {1000 + i}, thanks" for i in range(20)]
    texts += [f"see page {100000 + i} there" for i in range(20)]
    unseen = {"please contact ab-1234 today": "ab-1234", "my phone: 555-010-9999, thanks": "555-010-9999"}
    rows = spark.createDataFrame(list(enumerate([*texts, *unseen])), "doc_id long, text string")
    every = [*texts, *unseen]
    found = {every[r["doc_id"]]: [every[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "context"] for r in find_personal_data(rows).collect()}
    assert {text: spans for text, spans in found.items() if spans} == {text: [name] for text, name in unseen.items()}


def test_numbers_that_fail_their_own_check_stay_out(spark):
    # Card-like numbers and addresses are made up for the test.
    texts = [f"card 4111111111111111 of user{i}" for i in range(3)] + [f"write to user{i}@mail.example.com now" for i in range(20)]
    texts += ["write to 4111111111111112 now", "write to 4111-1111-1111-1112 now", "write to 999.1.1.1 now", "write to ab-1234 now"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r["doc_id"]] for r in find_personal_data(rows).collect() if any(s["kind"] == "context" for s in r["spans"])}
    assert found == {"write to ab-1234 now"}
