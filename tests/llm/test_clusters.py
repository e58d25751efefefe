"""Centroid clustering against a plain loop over all distances."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np

from candlewright.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int, vector int"


def plain_clusters(rows, k, rounds, size):
    good = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and good(v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    matrix = np.array([v for _, v in kept], np.int64)
    for turn in range(rounds + 1):
        distances = np.stack([((matrix - np.array(c)) ** 2).sum(axis=1) for c in centroids], axis=1)
        nearest, distance = distances.argmin(axis=1), distances.min(axis=1)
        for c in range(len(centroids)) if turn < rounds else ():
            if (members := matrix[nearest == c]).size:
                centroids[c] = [int(total) // len(members) for total in members.sum(axis=0)]
    digest = lambda c: sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted(
        (i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digest(c)) for (i, _), c, d in zip(kept, nearest, distance)
    )


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows], SCHEMA)


def test_equals_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + rng.normal(size=64) * 0.3).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)] + [rows[3], rows[3]]  # ties and repeated rows
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [math.nan] * 64), (2004, [math.inf] + [0.0] * 63), (2005, [None] + [0.0] * 63), (None, [0.0] * 64)]
    got = clusters.cluster_vectors(frame(spark, rows))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 40, 5, 64)


def test_few_dimensions_many_ties(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(0, 6, 2) / 256).tolist()) for i in range(300)]
    got = clusters.cluster_vectors(frame(spark, rows), clusters=7, rounds=4, size=2)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 7, 4, 2)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5] * 64), (2, [-0.5] * 64)]
    assert sorted(map(tuple, clusters.cluster_vectors(frame(spark, rows)).collect())) == plain_clusters(rows, 40, 5, 64)
    assert clusters.cluster_vectors(frame(spark, [])).collect() == []


def test_bounds_loosen_less_than_the_drift_and_never_too_little():
    rng = np.random.default_rng(6)
    tighter = 0
    for _ in range(300):
        size = int(rng.integers(2, 5))
        old = rng.normal(size=(5, size)) * 100
        new = old + rng.normal(size=(5, size)) * rng.choice([1, 30])
        radii = rng.random(5) * 60
        loosen = clusters.loosening(old, new, radii)
        drift = np.sqrt(((new - old) ** 2).sum(axis=1))
        for i in range(5):
            others = np.arange(5) != i
            ray = rng.normal(size=(200, size))
            ray /= np.sqrt((ray**2).sum(axis=1))[:, None]
            inside = old[i] + ray * radii[i] * rng.random((200, 1)) ** 0.2
            far = lambda c: np.sqrt(((inside[:, None] - c[None, others]) ** 2).sum(axis=2))
            assert (far(old) - far(new)).max() <= loosen[i]
            assert loosen[i] <= drift[others].max() * (1 + 1e-6)
            tighter += loosen[i] < drift[others].max() * 0.99
    assert tighter > 300


def test_registered_job(spark, tmp_path):
    rows = [(i, [i % 7 / 8] * 64) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(map(tuple, clusters.clustered_embeddings(spark, str(tmp_path)).collect())) == plain_clusters(rows, 40, 5, 64)
