"""Connected components of a large graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewright.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    ``links`` has long columns a and b.  Rounds of two steps, each a grouped
    minimum and a join, pull every node towards the smallest node near it until
    the links form stars (alternating large-star and small-star steps); the
    number of rounds grows with the logarithm of the graph's size.  A node with
    very many links is folded before the shuffle and its join is split by
    adaptive execution.  Links with a null end or from a node to itself are
    ignored; an empty table gives an empty result.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = keep(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = keep(near.unionByName(lowest.withColumnRenamed("m", "b")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same within one task: for nodes 0 to n - 1 and links a-b, the smallest node each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(up := root[root], root):
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
