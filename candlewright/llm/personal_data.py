"""Personal data in text: fixed patterns, and identifiers found by the company they keep.

E-mail addresses, network addresses, card and phone numbers have patterns of
their own.  They also serve as seeds: the words that stand before them are
patterns for identifiers of any form.  Patterns are as credible as the things
they introduce, and things as their patterns; a few rounds of scoring this
graph single out patterns that introduce personal data and little else.

All of it runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.tables import keep, read, text_rows

# Each match can only begin where a run of its characters begins, and no run is
# given back once taken: so long runs cost no more than others.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = r"(?<![\p{L}0-9])(?=[A-Za-z]{0,6}[-./:_]?[0-9])[A-Za-z0-9]++(?:[-./:_][A-Za-z0-9]++)*+"
"""Anything that may be an identifier: words with an early digit, and what hangs on them."""
REJECTED = r"^(?:[0-9](?:-?[0-9]){12,18}|[0-9]+(?:\.[0-9]+){3})$"
"""Numbers in the form of a card or network address: if their own pattern doesn't take them, no context makes them one."""
MARKS = {"email": "@", "phone": "+"}
IDENTIFIER_CHARACTERS = 6
ROUNDS = 3
SUPPORT = 5
"""Different things that a pattern must introduce to count."""
CREDIBLE = 0.8


def match_spans(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, match), counted in characters, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between the matches tells where they are.
    parts = F.arrays_zip(matches.alias("match"), F.split(text, pattern, -1).alias("gap"))
    parts = F.filter(parts, lambda p: p["match"].isNotNull())
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)")
    begin = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match")))).alias("found"))

    return F.when(F.size(matches) == 0, none).otherwise(F.aggregate(parts, begin, step, lambda done: done["found"]))


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a card number carry a right check digit."""
    digits = F.reverse(F.regexp_replace(number, r"[\x20-]", ""))
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return passes_luhn(match)
    if kind == "phone":
        return F.regexp_count(match, F.lit("[0-9]")).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Valid matches of all fixed patterns as an array of (kind, start, end, match), by kind and start."""
    return F.concat(*(_spans_of(kind, text) for kind in PATTERNS))


def _spans_of(kind: str, text: Column) -> Column:
    spans = F.filter(match_spans(text, PATTERNS[kind]), lambda s: is_valid(kind, s["match"]))
    spans = F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match")))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,match:string>>)")
    return F.when(text.contains(MARKS[kind]), spans).otherwise(none) if kind in MARKS else spans


def _contexts(text: Column, start: Column) -> Column:
    """The last word before a place, and the last two, with what joins them to it."""
    before = F.lower(F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40))))
    return F.array(*(F.regexp_extract(before, rf"((?:\p{{L}}+[^\p{{L}}0-9]{{1,4}}){{{n}}})$", 1) for n in (1, 2)))


def _shape(match: Column) -> Column:
    """Digits as 9 and letters as a, repeats shortened, so that identifiers of one form look alike."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(match, r"\p{L}", "a"), "[0-9]", "9"), r"(.)\1{3,}", "$1+")


def credible_patterns(edges: DataFrame) -> DataFrame:
    """Patterns that introduce personal data and little else: (pattern).

    ``edges`` has one row per pattern and thing it introduces somewhere (both
    text), with ``seed`` for things known to be personal data.
    """
    edges = keep(edges.groupBy("pattern", "thing").agg(F.max("seed").alias("seed")), "edges")
    trust = F.col("seed").cast("double")
    scored = edges.withColumn("trust", trust)
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("trust").alias("credit"), F.count("*").alias("things"))
        patterns = keep(patterns.where(F.col("things") >= SUPPORT).select("pattern", "credit"), "patterns")
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("credit") * F.col("credit"), F.lit(1e-9)))))
        things = edges.join(patterns, "pattern").groupBy("thing").agg((1 - doubt).alias("earned"))
        scored = edges.join(things, "thing", "left").withColumn("trust", F.greatest(trust, F.coalesce("earned", F.lit(0.0))))
    return patterns.where(F.col("credit") >= CREDIBLE).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document row: doc_id and spans (kind, start, end exclusive, in characters).

    Matches of the fixed patterns always stay.  Kind "context" adds identifiers
    introduced by a credible pattern: the words before it, whatever its form, or
    these words with identifiers of one form.  Null text is empty.  Rows equal in doc_id and text get equal results.
    """
    docs = text_rows(docs).withColumn("row", F.xxhash64("text"))
    spans = docs.withColumn("spans", pattern_spans(F.col("text"))).withColumn("others", match_spans(F.col("text"), IDENTIFIER))
    free = lambda o: (F.length(o["match"]) >= IDENTIFIER_CHARACTERS) & ~o["match"].rlike(REJECTED) & ~F.exists("spans", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    seeds = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"), F.lit(True).alias("seed")))
    others = F.transform(F.filter("others", free), lambda o: F.struct(o["start"].alias("start"), o["end"].alias("end"), o["match"].alias("match"), F.lit(False).alias("seed")))
    things = F.transform(F.concat(seeds, others), lambda t: F.struct(t.alias("t"), _contexts(F.col("text"), t["start"]).alias("contexts")))
    found = keep(spans.select("doc_id", "row", "spans", things.alias("things")), "personal")

    each = found.select("doc_id", "row", F.explode("things").alias("t")).select("doc_id", "row", "t.t.*", F.explode("t.contexts").alias("context"))
    each = each.where("context <> ''").withColumn("pattern", F.explode(F.array("context", F.concat_ws("|", "context", _shape(F.col("match"))))))
    patterns = credible_patterns(each.select("pattern", F.col("match").alias("thing"), "seed"))
    added = each.where("not seed").join(patterns, "pattern")
    added = added.groupBy("doc_id", "row").agg(F.array_sort(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("added"))
    base = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")
    added = added.select(F.col("doc_id").alias("_id"), F.col("row").alias("_row"), "added")
    found = found.join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row")), "left")
    return found.select("doc_id", F.concat(base, F.coalesce("added", none)).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of the table ``documents``: counts by pattern, all spans, and a digest of the patterns' spans."""
    found = find_personal_data(read(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "context")), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
