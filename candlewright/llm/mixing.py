"""Mixing sources to target weights with Pareto order sampling.

Every source gets a number of words to reach.  Where that is once or twice the
source's own size, all its documents are taken that many times for certain;
the rest is a sample of fixed size, by Pareto order sampling: each document's
random odds are divided by the odds of its inclusion, and the smallest ratios
win.  Long documents have better odds than short ones, in proportion to their
size.  The cut-off is found from sums over ranges of the ratio, so no source is
ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewright.llm.tables import keep, read

WEIGHTS = (3.0, 1.0, 2.0)
"""Weights of the sources in the order of their names, repeated as often as needed."""
SHARE = 1.5
"""Words of the mix as a multiple of all words."""
MOST_COPIES = 2
"""No document is taken more often."""
RANGES = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source: source and source_size.  ``share`` times
    the sum of all sizes is split by weight (other columns stay); a source stops at twice its size,
    and what it can't take goes to the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    room = F.col("source_size") * float(MOST_COPIES)
    # In order of room per weight the full sources come first; the level is what the others get per unit of weight.
    order = Window.orderBy("ratio", F.col("source").isNull(), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    leveled = (
        sizes.withColumn("weight", weight)
        .withColumn("room", room)
        .withColumn("ratio", F.col("room") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
    )
    target = F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room")))
    return leveled.select(*sizes.columns, target.alias("target"))


def _draws(docs: DataFrame, seed: int) -> Column:
    """A number in (0, 1) that is fixed for the document."""
    return (F.xxhash64(docs["doc_id"], docs["text"], F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)


def _size(docs: DataFrame) -> Column:
    return F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _ratio() -> Column:
    """The document's random odds by its odds of inclusion; null where all copies are certain.

    A document of its source's average size has the source's odds, one twice as long twice these.
    """
    odds, chance = F.col("draw") / (1 - F.col("draw")), F.col("chance")
    return F.when(chance > 0, odds / (chance / (1 - chance) * (F.col("size") + 1) / (F.col("mean_size") + 1)))


def inclusion_rules(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """What decides on a source's documents: ``targets`` with sure, chance, last and with_last.

    Every document is taken ``sure`` times and once more if its ratio is below
    ``last`` (or equal, if ``with_last``).  ``rows`` has source, size and draw.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("sure", F.least(F.floor(share), F.lit(MOST_COPIES)).cast("int")).withColumn("chance", share - F.col("sure"))
    rest = F.col("target") - F.col("sure") * F.col("source_size")
    drawn = _with_rules(rows, targets).withColumn("ratio", _ratio()).where("ratio is not null").withColumn("rest", rest)
    # ratio / (1 + ratio) lies in (0, 1) and keeps the order.
    drawn = drawn.withColumn("range", F.floor(F.col("ratio") / (1 + F.col("ratio")) * RANGES))

    def cut(part: DataFrame, key: str, begun: Column) -> DataFrame:
        """Per source, the key at which the running sum of words comes to the rest of the target, and the sums before and after."""
        summed = part.groupBy("source", key).agg(F.sum("size").alias("words"), F.first("rest").alias("rest"), begun.alias("begun"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy(key)) + F.col("begun")
        reached = summed.withColumn("upto", upto).where("upto >= rest").groupBy("source")
        return reached.agg(F.min(key).alias("cut"), F.min_by(F.col("upto") - F.col("words"), key).alias("below"), F.min_by("upto", key).alias("upto"))

    coarse = cut(drawn, "range", F.lit(0)).select(F.col("source").alias("s"), F.col("cut").alias("range_cut"), "below")
    inside = drawn.join(coarse, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("range_cut")))
    fine = cut(inside, "ratio", F.first("below")).withColumnRenamed("source", "s")
    # The document at the cut comes in if that brings the sum closer to the target.
    nearer = F.col("upto") - rest <= rest - F.col("below")
    found = targets.join(fine, F.col("source").eqNullSafe(F.col("s")), "left")
    return found.select(*targets.columns, F.col("cut").alias("last"), nearer.alias("with_last"))


def _with_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows with the columns of their source's rules: one row per source, so usually sent to the rows."""
    rules = rules.withColumnRenamed("source", "_source")
    return rows.join(rules, rows["source"].eqNullSafe(rules["_source"])).drop("_source")


def _copies() -> Column:
    ratio = _ratio()
    won = F.col("last").isNull() | (ratio < F.col("last")) | ((ratio == F.col("last")) & F.col("with_last"))
    return F.col("sure") + F.when(ratio.isNotNull() & won, 1).otherwise(0)


def _measured(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Every document's size and draw, and the rules of every source."""
    rows = keep(docs.select(docs["doc_id"], docs["source"], _size(docs).alias("size"), _draws(docs, seed).alias("draw")), "sizes")
    targets = keep(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))), "targets")
    return rows, keep(inclusion_rules(rows, targets), "rules")


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix's decision on every document row: doc_id, size, source_size, target, copies.

    Sizes are words separated by white space; null text has none.  Sources are
    ordered by code point with null, a source like any other, last.  The draw is
    a hash of doc_id, text and seed: reruns agree, and rows with equal draws in
    one source and size share their fate.  A document without words is seldom taken
    and adds nothing.
    """
    rows, rules = _measured(docs, seed)
    return _with_rules(rows, rules).select("doc_id", "size", "source_size", "target", _copies().alias("copies"))


def take_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each chosen document once per copy, in its own columns.

    Null texts, repeated rows and empty tables are treated as in ``mix_sources``.
    """
    rules = _measured(docs, seed)[1]
    own = [F.col(f"document.`{c}`") for c in docs.columns]
    rows = docs.select(docs["source"], _size(docs).alias("size"), _draws(docs, seed).alias("draw"), F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    chosen = _with_rules(rows, rules).select("document", _copies().alias("copies")).where("copies > 0")
    return chosen.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select(*own)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, repeats counted."""
    mixed = mix_sources(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
