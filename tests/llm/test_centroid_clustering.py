"""Centroid search and k-means against plain Python on whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tidewater.llm import centroid_clustering as cc

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, grid int"


def distance(x, y) -> int:
    return sum((a - b) ** 2 for a, b in zip(x, y))


@pytest.mark.parametrize("k,dimensions,spread", [(1, 3, 5), (8, 64, 300), (8, 2, 3), (40, 5, 50), (6, 4, 1)])
def test_walk_finds_the_first_nearest_centroid(k, dimensions, spread):
    rng = np.random.default_rng(k)
    centroids, vectors = (rng.integers(-spread, spread + 1, (n, dimensions)) for n in (k, 500))
    nearest, best = cc.Centroids(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert nearest.tolist() == every.argmin(1).tolist() and best.tolist() == every.min(1).tolist()


def plain(rows, dimensions, k, rounds):
    usable = [(key, [math.floor(1024 * float(np.float32(x))) for x in v]) for key, v in rows
              if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 131072 for x in v)]
    first = sorted(usable, key=lambda r: (hashlib.sha256(f"3:{'null' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in first[:k]]
    near = lambda x: min((distance(x, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, x in usable:
            groups[near(x)[1]].append(x)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    return [(key, near(x)[1], near(x)[0]) for key, x in usable], centroids


def test_clusters_match_plain_python_with_odd_vectors(spark):
    rng = random.Random(2)
    rows = [(i // 2 if i % 9 == 0 else i, [rng.gauss(i % 4, 1) for _ in range(4)]) for i in range(400)]
    rows += [(900 + i, rows[5][1]) for i in range(150)] + [(None, rows[6][1])]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 3), (1003, [1.0, None, 0.0, 0.0]), (1004, [math.nan] * 4), (1005, [math.inf, 0.0, 0.0, 0.0]),
             (1006, [1e30, 0.0, 0.0, 0.0]), (1007, [0.0] * 5), (1008, [-0.0001, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(6)
    got, centroids = cc.cluster(table, 4, 5, 4, 3, "vec_id", "embedding")
    want, want_centroids = plain(rows, 4, 5, 4)
    order = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)
    assert centroids.values.tolist() == want_centroids
    assert centroids.digest(0) == hashlib.sha256(",".join(map(str, want_centroids[0])).encode()).hexdigest()


def test_fewer_vectors_than_centroids_and_none(spark):
    one, centroids = cc.cluster(spark.createDataFrame([(7, [1.0, 2.0], "x", 1)], SCHEMA), 2, 8, 3, 3, "vec_id", "embedding")
    assert [tuple(r) for r in one.collect()] == [(7, 0, 0)] and centroids.values.tolist() == [[1024, 2048]]
    none, centroids = cc.cluster(spark.createDataFrame([(7, None, "x", 1)], SCHEMA), 2, 8, 3, 3, "vec_id", "embedding")
    assert none.collect() == [] and centroids is None
