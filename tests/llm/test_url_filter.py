"""Verdicts on URLs against plain patterns."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from candlewright.llm import url_filter

SCHEMA = "page_id long, url string, host string, terms int, verdict int"


def frame(spark, urls):
    return spark.createDataFrame([(i, url, "x", 1, 2) for i, url in enumerate(urls)], SCHEMA)


def test_rules_decide_first_and_the_longest_wins(spark):
    urls = {
        "http://WWW.Example.COM/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com/english": ("example.com", "/english", "com/", "allow"),
        "https://casino.com/": ("casino.com", "/", "com/", "allow"),
        "https://a.net/fr/x": ("a.net", "/fr/x", "net/fr/", "block"),
        "https://anet/fr/x": ("anet", "/fr/x", None, "allow"),
        "https://a.com": ("a.com", "", None, "allow"),
        "https://a.org?u=http://b.com/": ("a.org", "", None, "allow"),
        "x\n://ÀB.org#/": ("Àb.org", "", None, "allow"),
        "no-scheme.com/en/": ("", "", None, "allow"),
        "no-scheme casino": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = url_filter.judge_urls(frame(spark, list(urls)))
    assert got.columns == ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
    assert [tuple(row)[1:5] for row in got.orderBy("page_id").collect()] == list(urls.values())


def test_one_strict_or_two_different_soft_terms_reject(spark):
    urls = {
        "http://a.org/free": "allow", "http://free.org/free": "allow", "http://a.org/free-bets": "block", "http://a.org/freebets": "allow",
        "http://a.org/c%61sino": "block", "http://casinos888.org": "block", "http://a.org/occasino": "allow", "http://écasino.org": "allow",
        "http://a.org/?q=PORN": "block", "http://a.org/" + "a/" * 20000 + "xxx": "block",
    }
    got = url_filter.judge_urls(frame(spark, list(urls))).orderBy("page_id").collect()
    assert [row["verdict"] for row in got] == list(urls.values())


def test_terms_equal_those_found_by_patterns(spark):
    rng = random.Random(2)
    terms = [*url_filter.STRICT_TERMS, *url_filter.SOFT_TERMS]
    pieces = [*terms, "a", "the", "é", "-", ".", "/", "7", "_", "%41"]
    urls = ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(500)] + [None, "", "ad"]
    rows = frame(spark, urls).select("page_id", url_filter.url_terms(F.col("url")).alias("found")).orderBy("page_id").collect()
    for url, row in zip(urls, rows):
        text = (url or "").replace("%41", "a")
        for kind, words in (("strict", url_filter.STRICT_TERMS), ("soft", url_filter.SOFT_TERMS)):
            assert row["found"][kind] == sorted(t for t in words if re.search(rf"(?<![^\W\d_]){re.escape(t)}(?![^\W\d_])", text)), url


def test_no_pages_and_no_terms(spark):
    assert url_filter.judge_urls(frame(spark, [])).collect() == []
    assert url_filter.judge_urls(frame(spark, ["http://casino.org"]), strict=(), soft=()).first()["verdict"] == "allow"


def test_registered_job(spark, tmp_path):
    frame(spark, ["http://a.com/", "http://spam.org/"]).write.parquet(str(tmp_path / "pages.parquet"))
    assert {r["page_id"]: r["verdict"] for r in url_filter.judged_pages(spark, str(tmp_path)).collect()} == {0: "allow", 1: "block"}
