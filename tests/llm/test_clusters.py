"""Centroid clustering in whole numbers against a plain search over all centroids."""

from __future__ import annotations

import hashlib

import numpy as np

from velocohort.llm import clusters

COLUMNS = "vec_id long, embedding array<float>, cluster string"


def plain(vectors: dict, k: int, rounds: int) -> dict:
    """Every vector measured against every centroid."""
    points = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def assigned():
        away = {i: [sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids] for i, p in points.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in away.items()}

    for _ in range(rounds):
        found = assigned()
        for c in range(len(centroids)):
            own = [points[i] for i, (n, _) in found.items() if n == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assigned()
    total = {c: sum(d for n, d in found.values() if n == c) for c in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, total[c], sum(total.values()), digest[c]) for i, (c, d) in found.items()}


def test_guided_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(4)
    for size, spread in ((2, 3), (3, 2), (16, 50)):  # Small ranges give many ties.
        centroids = clusters.Centroids(rng.integers(-spread, spread, (20, size)).tolist())
        x = rng.integers(-spread, spread, (3000, size))
        away = ((x[:, None] - centroids.points[None]) ** 2).sum(axis=2)
        number, distance = centroids.nearest(x)
        assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_clusters_equal_the_plain_search(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(200, 5)) + rng.integers(-2, 3, (200, 1)), 1)
    x[50:90] = x[0]
    rows = [(i * 3, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5]
    table = spark.createDataFrame(rows + [(1000 + i, v, "x") for i, v in enumerate(odd)], COLUMNS)
    found = clusters.clustered(table.repartition(5), k=7, dimensions=5)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain({i: v for i, v, _ in rows}, 7, 3)


def test_fewer_vectors_than_centroids(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x"), (None, [0.0, 2.0], "x")], COLUMNS)
    found = {(r.vec_id, r.cluster, r.distance) for r in clusters.clustered(table, dimensions=2, rounds=0).collect()}
    assert found == {(1, 0, 0), (2, 0, 0), (None, 0, 4096)}
    assert clusters.clustered(table, dimensions=3).count() == 0
