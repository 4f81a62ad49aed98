"""Nearest centroids by the threshold algorithm, and k-means on an integer grid built on it.

Every dimension keeps its centroids in the order of their values. A vector looks up its own value in
each list and walks outward, always to the nearer side. Each centroid that it meets gets an exact
distance. An unmet centroid lies at least as far away in every dimension as the next ones on the
lists, so the walk may end once the sum of those squared distances exceeds the best exact one.

Vectors are rounded down to a grid first. All sums are then exact integers, and the result depends
neither on the order of rows nor on their partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.llm import texts as tx

GRID = 1024
# Larger grid values could take a squared distance of 64 dimensions beyond 64 bits.
MOST = 1 << 27
# Vectors walk their lists in groups whose arrays fit in a processor's cache.
GROUP = 2048
_FAR = np.int64(1) << 62


def grid_values(vector: Column, dimensions: int) -> Column:
    """The vector as integers ``floor(1024 * x)``, or null where it can't be used.

    A vector is unusable if it is null, has another number of components, or has a component that is
    null, not finite, or of a size of 131,072 or more.
    """
    def rounded(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        right = (sizes == dimensions) & vectors.is_valid().to_numpy(zero_copy_only=False)
        parts = vectors.filter(pa.array(right)).flatten()
        x = np.floor(GRID * parts.cast(pa.float64()).to_numpy(zero_copy_only=False)).reshape(-1, dimensions)
        good = (np.abs(x) < MOST).all(1)
        right[right] = good
        bounds = np.r_[0, np.cumsum(right * dimensions)].astype(np.int32)
        values = pa.array(x[good].astype(np.int32).ravel())
        return pa.ListArray.from_arrays(pa.array(bounds, mask=np.r_[~right, False]), values)

    return tx.computed(rounded, "array<int>", vector)


@dataclass
class Centroids:
    """Centroids (rows) with their values in each dimension in ascending order."""

    values: np.ndarray

    def __post_init__(self) -> None:
        self.order = np.argsort(self.values, 0, kind="stable")
        self.sorted = np.take_along_axis(self.values, self.order, 0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid; of equally near ones, the first."""
        parts = [self._walk(vectors[at:at + GROUP]) for at in range(0, len(vectors), GROUP)]
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2

    def _walk(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, d = self.values.shape
        dimension = np.arange(d)
        above = np.stack([np.searchsorted(self.sorted[:, j], x[:, j]) for j in range(d)], 1)
        below = above - 1
        best, winner = np.full(len(x), _FAR), np.full(len(x), k)
        met = np.zeros((len(x), k), bool)
        active = np.arange(len(x))

        def gaps(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Distance to the next centroid below and above in each list; a finished side is far away."""
            lo, hi = below[rows], above[rows]
            down = np.where(lo >= 0, x[rows] - self.sorted[np.maximum(lo, 0), dimension], _FAR)
            up = np.where(hi < k, self.sorted[np.minimum(hi, k - 1), dimension] - x[rows], _FAR)
            return down, up

        down, up = gaps(active)
        while len(active):
            lower = down <= up
            at = np.where(lower, below[active], above[active])
            below[active] -= lower
            above[active] += ~lower
            new = np.zeros((len(active), k), bool)
            new[np.arange(len(active))[:, None], self.order[at, dimension]] = True
            new &= ~met[active]
            met[active] |= new
            row, centroid = np.nonzero(new)
            exact = np.full((len(active), k), _FAR)
            exact[row, centroid] = ((x[active[row]] - self.values[centroid]) ** 2).sum(1)
            first = exact.argmin(1)
            distance = exact[np.arange(len(active)), first]
            better = (distance < best[active]) | ((distance == best[active]) & (first < winner[active]))
            best[active[better]], winner[active[better]] = distance[better], first[better]
            down, up = gaps(active)
            frontier = np.minimum(down, up)
            # A finished list has met every centroid, so nothing is left to find.
            on = (frontier < _FAR).all(1)
            on[on] = (frontier[on] ** 2).sum(1) <= best[active[on]]
            active, down, up = active[on], down[on], up[on]
        return winner, best

    def digest(self, number: int) -> str:
        """Hexadecimal SHA-256 of a centroid's components, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.values[number])).encode()).hexdigest()


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def _sums(centroids: Centroids) -> Callable:
    """Number and component sums of the vectors of each centroid, once for each partition."""
    k, d = centroids.values.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, d), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), d)
            nearest, _ = centroids.nearest(x)
            count += np.bincount(nearest, minlength=k)
            for c in range(k):
                total[c] += x[nearest == c].sum(0)
        number = np.repeat(np.arange(k), d + 1)
        place = np.tile(np.arange(d + 1), k)
        yield pa.record_batch([pa.array(number, pa.int32()), pa.array(place, pa.int32()), pa.array(np.c_[total, count].ravel())],
                              names=["centroid", "place", "total"])

    return sums


def assign(values: Column, centroids: Centroids) -> Column:
    """Struct of the nearest centroid's number (``cluster``) and squared ``distance`` for grid values."""
    shared = SparkContext.getOrCreate().broadcast(centroids)

    def nearest(vectors: pa.Array) -> pa.Array:
        cluster, distance = shared.value.nearest(_matrix(vectors, shared.value.values.shape[1]))
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=["cluster", "distance"])

    return tx.computed(nearest, "struct<cluster:int,distance:bigint>", values)


def cluster(vectors: DataFrame, dimensions: int, k: int, rounds: int, seed: int, key: str, vector: str) -> tuple[DataFrame, Centroids | None]:
    """Each usable vector's ``key``, ``cluster`` and squared ``distance`` after ``rounds`` of k-means, and the centroids.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<key>``; rows with
    equal keys are taken in the order of their values, and a null key reads ``null``. Fewer usable vectors
    give fewer centroids, and none give no centroids and no rows. Each round replaces a centroid by its vectors' mean, rounded
    down; a centroid without vectors stays. Only ``k`` rows of sums a round reach the driver. Rows
    that ``grid_values`` can't use are left out; other columns are ignored.
    """
    kept = workspace.checkpoint(vectors.select(F.col(key).alias("key"), grid_values(F.col(vector), dimensions).alias("grid")).filter("grid IS NOT NULL"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("null"))), 256)
    first = kept.select(rank.alias("rank"), "grid").orderBy("rank", "grid").limit(k).collect()
    if not first:
        return kept.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), None
    centroids = Centroids(np.array([row["grid"] for row in first], np.int64))
    for _ in range(rounds):
        found = kept.select("grid").mapInArrow(_sums(centroids), "centroid int, place int, total bigint")
        found = found.groupBy("centroid", "place").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((len(first), dimensions + 1), np.int64)
        total[found["centroid"].to_numpy(), found["place"].to_numpy()] = found["total"].to_numpy()
        count = total[:, -1:]
        centroids = Centroids(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids.values))
    near = F.col("near")
    return kept.select("key", assign(F.col("grid"), centroids).alias("near")).select(
        F.col("key").alias(key), near.cluster.alias("cluster"), near.distance.alias("distance")), centroids
