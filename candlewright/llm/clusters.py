"""Centroid clustering that skips most distances (k-means with geometric drift bounds).

Every vector keeps a lower bound of its distance to the second-nearest centroid.
When centroids move, the bound is loosened, but by less than the full drift: the
vectors of a cluster lie in a sphere, and in the plane through the sphere's
centre and the old and new place of another centroid, the angle between the
sphere and the drift limits how much closer that centroid can have come.  Only vectors whose
bound no longer exceeds the distance to their own centroid are compared with all
centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.tables import keep, read

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
SEED = 2

STATE = "vec_id long, vector array<int>, cluster int, distance long, bound double"
_ROUNDING = 1e-9
"""Far above the relative error of a square root; bounds are held this much lower."""


def largest_component(size: int) -> int:
    """Up to this size, squared distances between vectors of ``size`` integer components fit 64 bits."""
    return min(isqrt((1 << 60) // max(size, 1)), (1 << 31) - 1)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel().astype(np.int32)))


def integer_vectors(vectors: DataFrame, size: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Vectors with exactly ``size`` components, each x as the integer floor(scale * x): vec_id, vector.

    Left out are rows without vec_id, vectors with null or non-finite components
    and vectors whose squared distances would not fit 64 bits.
    """
    limit = largest_component(size)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), size), False))
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
            good = (np.abs(values) < limit // scale).all(axis=1)  # false for NaN, which null becomes
            grid = np.floor(values[good] * scale).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(good)), _lists(grid)], ["vec_id", "vector"])

    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].alias("vector"))
    return rows.where("vec_id is not null").mapInArrow(convert, "vec_id long, vector array<int>")


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose vec_id has the smallest hashes, in the order of these."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(hashed.alias("hash"), "vector").orderBy("hash", "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Per cluster, how much closer any other centroid can have come to a vector of it.

    Cluster i is a sphere around old[i].  For a centroid that moves from p to q,
    |x - p| - |x - q| is largest where x lies in the direction of the drift: it is at most |p - q| times the
    cosine of the angle at the middle of p and q between the drift and x, because the points of equal
    difference are a hyperbola with foci p and q, which stays within its asymptotes.
    """
    old, new = old.astype(float), new.astype(float)
    drift = new - old
    length = np.sqrt((drift**2).sum(axis=1))
    ray = old[:, None, :] - ((old + new) / 2)[None, :, :]  # from the middle of each drift to each sphere's centre
    far = np.sqrt((ray**2).sum(axis=2))
    cosine = np.einsum("ijk,jk->ij", ray, drift) / np.maximum(far * length, 1e-300)
    angle = np.arccos(np.clip(cosine, -1, 1)) - np.arcsin(np.minimum(radii[:, None] / np.maximum(far, 1e-300), 1))
    closer = np.where(radii[:, None] >= far, length, length * np.maximum(np.cos(np.maximum(angle, 0)), 0))
    np.fill_diagonal(closer, 0)
    return closer.max(axis=1, initial=0) * (1 + _ROUNDING) + _ROUNDING


def _assign(centroids: np.ndarray, loosen: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nearest centroid of every vector, exactly; at equal distance the smaller number.

    With ``loosen``, vectors come with their last cluster and bound, and most keep
    the cluster without a look at the other centroids.
    """
    size = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            if loosen is None:
                cluster, distance, bound = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
                open_rows = np.arange(len(vectors))
            else:
                cluster = batch.column("cluster").to_numpy().copy()
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                bound = batch.column("bound").to_numpy() - loosen[cluster]
                open_rows = np.flatnonzero(np.sqrt(distance) * (1 + _ROUNDING) >= bound)
            some = vectors[open_rows]
            every = (some**2).sum(axis=1)[:, None] - 2 * (some @ centroids.T) + (centroids**2).sum(axis=1)
            nearest = every.argmin(axis=1)
            at = np.arange(len(some))
            cluster[open_rows], distance[open_rows] = nearest, every[at, nearest]
            every[at, nearest] = np.iinfo(np.int64).max  # leaves the second-nearest
            bound[open_rows] = np.sqrt(every.min(axis=1, initial=np.iinfo(np.int64).max)) * (1 - _ROUNDING)
            columns = [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(distance), pa.array(bound)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cluster", "distance", "bound"])

    return assign


def _sums(clusters: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of a task's vectors, a row per cluster: componentwise sums, number of vectors, largest distance."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count, farthest = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            order = np.argsort(cluster, kind="stable")
            here, first = np.unique(cluster[order], return_index=True)
            if len(here):
                total[here] += np.add.reduceat(_matrix(batch.column("vector"), size)[order], first, axis=0)
                count += np.bincount(cluster, minlength=clusters)
                np.maximum.at(farthest, cluster, batch.column("distance").to_numpy())
        here = np.flatnonzero(count)
        totals = pa.ListArray.from_arrays(pa.array(np.arange(len(here) + 1, dtype=np.int32) * size), pa.array(total[here].ravel()))
        columns = [pa.array(here.astype(np.int32)), totals, pa.array(count[here]), pa.array(farthest[here])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "total", "n", "farthest"])

    return sums


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means of the clusters, rounded down, and the radii of their spheres.  An empty cluster stays where it is."""
    parts = state.select("vector", "cluster", "distance").mapInArrow(_sums(*centroids.shape), "cluster int, total array<long>, n long, farthest long")
    spread = parts.select("cluster", "n", "farthest", F.posexplode("total").alias("place", "part"))
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    rows = spread.groupBy("cluster", "place").agg(exact("part").alias("total"), exact("n").alias("n"), F.max("farthest").alias("farthest"))
    moved, radii = centroids.copy(), np.zeros(len(centroids))
    for row in rows.collect():  # clusters times components
        moved[row["cluster"], row["place"]] = int(row["total"]) // int(row["n"])
        radii[row["cluster"]] = row["farthest"] ** 0.5 * (1 + _ROUNDING)
    return moved, radii


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = COMPONENTS, scale: int = SCALE, seed: int = SEED
) -> DataFrame:
    """k-means over integer grids: one row per vector with its cluster after ``rounds`` moves of the centroids.

    Components become floor(``scale`` * x); see ``integer_vectors`` for the rows
    left out.  The start centroids are drawn by a hash of vec_id and ``seed``.  All
    distances, means and ties are exact, so the result does not depend on how the
    rows are spread.  With fewer vectors than clusters every vector starts a cluster;
    repeated rows count each; an empty table gives no rows.

    Result: vec_id, cluster, distance (squared, to its centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all), centroid_sha256 (of the
    centroid's components, joined by commas).
    """
    vectors = integer_vectors(vectors, size, scale)
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, size)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    state = keep(vectors.mapInArrow(_assign(centroids, None), STATE), "clusters")
    for _ in range(rounds):
        moved, radii = moved_centroids(state, centroids)
        state = keep(state.mapInArrow(_assign(moved, loosening(centroids, moved, radii)), STATE), "clusters")
        centroids = moved
    inertia = {row["cluster"]: int(row["inertia"]) for row in state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    facts = state.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the table ``embeddings``."""
    return cluster_vectors(read(spark, tables_dir, "embeddings"))
