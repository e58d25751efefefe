"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors at cosine c lie sqrt(2 - 2c) apart; call that epsilon.  Sorted by
the cells of a grid of that width on their leading principal dimensions, near
vectors come in few stretches of the sequence.  Stretches are compared from
large to small, and a pair of stretches whose bounding boxes lie further apart
than epsilon is skipped whole: projections never lie further apart than the
vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.components import connected_components, roots
from candlewright.llm.tables import keep, read

COSINE = 0.9
GRID_DIMENSIONS = 8
FIT_VECTORS = 10_000
"""Vectors that the principal dimensions are fitted on.  They only steer what is skipped, never the result."""
BLOCK_BYTES = 2 << 20
"""Size of one block of the sequence: two blocks are compared at a time."""
LEAF_VECTORS = 256

USABLE = """size(vector) > 0 and exists(vector, x -> x <> 0)
    and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
BLOCK = "block long, id binary, copies binary, vectors binary, places binary, low array<double>, high array<double>"
LINKS = "vec_id long, links long, low long"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest part so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """The leading principal dimensions as columns."""
    if not len(sample):
        return np.zeros((sample.shape[1], 0))
    _, axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(sample.shape[1], -1))
    return axes[:, ::-1][:, :GRID_DIMENSIONS]


def places_of(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the axes and, last, the length of what they leave out: distances between these never exceed the true ones."""
    on = vectors @ axes
    return np.column_stack([on, np.sqrt(np.maximum(1 - (on * on).sum(axis=1), 0))])


def box_gap(low_a, high_a, low_b, high_b) -> float:
    """Squared distance between two boxes."""
    gap = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
    return float((gap * gap).sum())


def join_stretches(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, same: bool, cosine: float) -> Iterator[tuple]:
    """Rows of a and b that link, by splitting both stretches until they are small or provably far apart."""
    todo = [(0, len(a), 0, len(b))]
    reach = 2 - 2 * cosine + 1e-6
    while todo:
        i, j, k, m = todo.pop()
        if i == j or k == m or same and k > i:
            continue
        if box_gap(at_a[i:j].min(0), at_a[i:j].max(0), at_b[k:m].min(0), at_b[k:m].max(0)) > reach:
            continue
        if max(j - i, m - k) <= LEAF_VECTORS:
            x, y = np.nonzero(a[i:j] @ b[k:m].T >= cosine)
            x, y = x + i, y + k
            if same:
                x, y = x[x > y], y[x > y]
            yield x, y
        else:
            step = max(LEAF_VECTORS, 1 << (max(j - i, m - k) - 1).bit_length() - 1)
            todo += [(p, min(p + step, j), q, min(q + step, m)) for p in range(i, j, step) for q in range(k, m, step)]


def _place(axes: np.ndarray, width: int, cell: float) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = places_of(unit(_matrix(batch.column("vector"), width)), axes)
            cells = pa.array(np.floor(at / cell).astype(np.int32).tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cell"])

    return place


def _pack(axes: np.ndarray, width: int) -> Callable:
    """Blocks of the sorted sequence, numbered by task and place."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, held = TaskContext.get().partitionId() << 32, [], 0
        size = max(LEAF_VECTORS, BLOCK_BYTES // (8 * width))

        def block(rows: pa.Table) -> pa.RecordBatch:
            vectors = unit(_matrix(rows.column("vector").combine_chunks(), width))
            at = places_of(vectors, axes)
            fields = (rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy(), vectors, at)
            return pa.RecordBatch.from_pylist([{
                "block": number, **{k: np.ascontiguousarray(v).tobytes() for k, v in zip(("id", "copies", "vectors", "places"), fields)},
                "low": at.min(0).tolist(), "high": at.max(0).tolist(),
            }])

        for batch in batches:
            waiting.append(batch)
            held += batch.num_rows
            while held >= size:
                rows = pa.Table.from_batches(waiting)
                yield block(rows.slice(0, size))
                waiting, held, number = rows.slice(size).to_batches(), held - size, number + 1
        if held:
            yield block(pa.Table.from_batches(waiting))

    return pack


def _links(cosine: float) -> Callable:
    """Links between two blocks, summed up: per vector how many it has, and the smallest vector it hangs together with."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            same = pair["block_a"] == pair["block_b"]
            ids, copies = ([np.frombuffer(pair[f"{f}_{s}"], np.int64) for s in "ab"] for f in ("id", "copies"))
            rows, at = ([np.frombuffer(pair[f"{f}_{s}"]).reshape(len(i), -1) for s, i in zip("ab", ids)] for f in ("vectors", "places"))
            found = [(np.zeros(0, np.int64),) * 2, *join_stretches(*rows, *at, same, cosine)]
            x, y = (np.concatenate(z) for z in zip(*found))
            y = y if same else y + len(ids[0])
            ids, copies = (f[0] if same else np.concatenate(f) for f in (ids, copies))
            count = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
            order = np.argsort(ids)  # so that the smallest node of a component has the smallest id
            rank = np.argsort(order)
            low = ids[order[roots(len(ids), rank[x], rank[y])]][rank]
            hit = count > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(count[hit].astype(np.int64)), pa.array(low[hit])], ["vec_id", "links", "low"])

    return links


def near_blocks(blocks: DataFrame, cosine: float) -> DataFrame:
    """Pairs of blocks (block_a <= block_b) whose boxes may hold a link, found from large intervals of the sequence down."""
    level, levels = blocks.select("block", "low", "high"), []
    bits = 0
    while True:
        levels.append(level)
        if level.count() <= 1:
            break
        bits = 32 if bits == 0 else bits + 4  # a task's blocks, then 16 tasks, 256 tasks ...
        parts = blocks.select(F.expr(f"shiftright(block, {bits})").alias("block"), F.posexplode(F.arrays_zip("low", "high")))
        parts = parts.groupBy("block", "pos").agg(F.min("col.low").alias("low"), F.max("col.high").alias("high"))
        parts = parts.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pos", "low", "high"))).alias("box"))
        level = keep(parts.select("block", F.col("box.low").alias("low"), F.col("box.high").alias("high")), "intervals")
    pairs = levels[-1].select(F.col("block").alias("block_a"), F.col("block").alias("block_b"))
    for up, level in reversed(list(enumerate(levels[:-1]))):
        shift = 32 if up == 0 else 4
        child = level.withColumn("parent", F.expr(f"shiftright(block, {shift})"))
        a = child.select(F.col("parent").alias("block_a"), F.col("block").alias("a"), F.col("low").alias("la"), F.col("high").alias("ha"))
        b = child.select(F.col("parent").alias("block_b"), F.col("block").alias("b"), F.col("low").alias("lb"), F.col("high").alias("hb"))
        boxes = F.arrays_zip("la", "ha", "lb", "hb")
        apart = F.aggregate(boxes, F.lit(0.0), lambda s, x: s + F.pow(F.greatest(F.lit(0.0), x["la"] - x["hb"], x["lb"] - x["ha"]), F.lit(2.0)))
        pairs = pairs.join(a, "block_a").join(b, "block_b").where("a <= b").where(apart <= 2 - 2 * cosine + 1e-6)
        pairs = keep(pairs.select(F.col("a").alias("block_a"), F.col("b").alias("block_b")), "pairs")
    return pairs


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between all vectors at a cosine of at least ``cosine``, one row per vec_id.

    Result: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable), kept (vec_id is component_id).  Null and zero
    vectors and those with null, infinite or NaN parts link with nothing, nor do
    vectors of different length with each other.  Equal vectors are compared as
    one and counted as many.  Repeated rows count once; rows without vec_id are
    left out.
    """
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null")
    usable = rows.where(F.coalesce(F.expr(USABLE), F.lit(False)))
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"))
    distinct = keep(distinct, "vectors")
    widths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]  # one, if all come from one model
    empty = rows.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("low")).limit(0)
    links = keep(reduce(DataFrame.unionByName, [_links_of_width(distinct, w, cosine) for w in widths], empty), "links")

    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "first", "left").join(components, F.col("first") == F.col("node"), "left")
    found = found.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    found = usable.join(found, "vector").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    found = rows.select("vec_id").distinct().join(found, "vec_id", "left")
    found = found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links_of_width(distinct: DataFrame, width: int, cosine: float) -> DataFrame:
    """Summed links between the distinct vectors of one length."""
    rows = distinct.where(F.size("vector") == width).select(F.col("first").alias("vec_id"), "copies", "vector")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(FIT_VECTORS).select("vector").toArrow().column("vector").combine_chunks()
    axes = principal_axes(unit(_matrix(sample, width)))
    cell = float(np.sqrt(2 - 2 * cosine))
    placed = rows.mapInArrow(_place(axes, width, cell), "vec_id long, copies long, vector array<double>, cell array<int>")
    placed = placed.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    blocks = keep(placed.mapInArrow(_pack(axes, width), BLOCK), "blocks")
    pairs = near_blocks(blocks, cosine)
    for side in "ab":
        fields = [F.col("block").alias(f"block_{side}"), *(F.col(c).alias(f"{c}_{side}") for c in ("id", "copies", "vectors", "places"))]
        pairs = pairs.join(blocks.select(fields), f"block_{side}")
    return pairs.mapInArrow(_links(cosine), LINKS)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of near-duplicate vectors of the table ``embeddings``."""
    return link_vectors(read(spark, tables_dir, "embeddings"))
