"""Accept or reject web pages by their URL.

Rules for hosts and paths decide first.  Every other URL is read once by an
Aho-Corasick automaton of weighted terms: one strict term rejects it, soft
terms, which are harmless alone, only when several different ones meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.tables import read


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Terms that mark a page as unwanted wherever they stand in its URL.
STRICT_TERMS = (
    "camgirl", "camgirls", "casino", "casinos", "escort", "escorts", "hentai", "keygen", "linkfarm", "milf", "payday-loan",
    "payday-loans", "porn", "porno", "sexcam", "sexcams", "spam", "viagra", "warez", "xxx",
)
# Terms of advertising, betting, adult and pirate sites that also occur in harmless URLs.
SOFT_TERMS = (
    "ad", "adult", "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "coupon", "coupons", "crack", "credit", "dating",
    "deal", "deals", "download", "farm", "free", "girls", "hot", "jackpot", "live", "loan", "loans", "lottery", "naked", "nude",
    "online", "pills", "poker", "promo", "serial", "sex", "slot", "slots", "torrent", "track", "tracker", "tracking", "win",
)
SOFT_HITS = 2
"""Different soft terms that reject a URL together."""


def url_terms(urls: Column, strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS) -> Column:
    """The different terms in each URL: a struct of the sorted arrays ``strict`` and ``soft``.

    A term counts where no letter stands before or after it, so ``bet`` is not
    found in ``alphabet``, but in ``bet365``.  Case and percent-encoding make no
    difference.  A null URL has no terms.
    """
    kinds = {term.lower(): "soft" for term in soft} | {term.lower(): "strict" for term in strict}

    @F.pandas_udf("strict array<string>, soft array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in kinds:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            texts = [unquote(url).lower() if url else "" for url in batch]
            ends = np.cumsum([len(text) + 1 for text in texts])
            whole = "\n".join(texts) + "\n"
            found = {"strict": [set() for _ in texts], "soft": [set() for _ in texts]}
            for last, term in automaton.iter(whole) if kinds else ():
                before = last - len(term)
                if not whole[last + 1].isalpha() and (before < 0 or not whole[before].isalpha()):
                    found[kinds[term]][np.searchsorted(ends, last, side="right")].add(term)
            yield pd.DataFrame({kind: [sorted(terms) for terms in rows] for kind, rows in found.items()})

    return find(urls)


def matching_rule(host: Column, path: Column, rules: Iterable[Rule] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does.

    Every rule adds to the expression, so this is for tens of rules, not for a block list.
    """
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        choice = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), strict_terms, soft_terms.

    The host is what stands between the first ``://`` and the next ``/``, ``?``
    or ``#``, with A-Z in lower case; the path follows it up to ``?`` or ``#``.  Both are
    empty for a null URL and for one without ``://``, which only terms can
    reject.  The longest fitting rule decides; without one, ``rule`` is null and
    the terms decide.  Repeated rows are judged each.  Nothing is shuffled.
    """
    url = F.coalesce(pages["url"], F.lit(""))
    part = lambda n: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    parts = pages.select(
        pages["page_id"], F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"), part(2).alias("path"),
        url_terms(pages["url"], strict, soft).alias("terms"),
    )
    judged = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    rejected = (F.size("terms.strict") > 0) | (F.size("terms.soft") >= soft_hits)
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page of the table ``pages``."""
    return judge_urls(read(spark, tables_dir, "pages"))
