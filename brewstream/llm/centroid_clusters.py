"""K-means on an integer grid, exact to the last digit, with few distance computations.

Each vector keeps its nearest and its second-nearest centroid, an upper bound of the distance
to the first and a lower bound of the distance to all others.  After the centroids have moved:

1. the bounds move with them, and a vector whose bounds still don't overlap stays where it is;
2. any other vector measures its two remembered centroids and starts from the closer one;
3. the neighbours of that centroid are scanned in order of their distance from it, inside a
   ball that is as large as the second-best distance allows and shrinks whenever one improves it;
4. the centroids met there are compared by whole-number squared distances, so that rounding
   decides nothing and ties go to the smaller number.

A round is one pass over the vectors: tasks hold the centroids and send back one sum for each.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream.llm.storage import discard, stored

SLACK = 1e-3  # in grid units: far above the rounding of distances, so that only sure cases skip the search
_STATE = "id long, place array<int>, nearest int, second int, upper double, lower double, sums array<long>"
_NAMES = [field.split()[0] for field in _STATE.split(", ")]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Of each point to the centroid in the same row, in whole numbers."""
    gaps = points.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", gaps, gaps)


@dataclass
class Centroids:
    """Centroids, how far each has moved, and the neighbours of each by rising distance."""

    places: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        k = len(self.places)
        self.apart = np.array([np.sqrt(squared_distances(self.places, place)) for place in self.places]).reshape(k, k)
        self.order = np.argsort(self.apart, axis=1, kind="stable")
        others = np.where(np.eye(k, dtype=bool), np.inf, self.apart)
        self.half_gap = others.min(axis=1, initial=np.inf) / 2
        self.others_moved = np.where(np.eye(k, dtype=bool), 0, self.moved).max(axis=1, initial=0)


def search(points: np.ndarray, nearest: np.ndarray, second: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, ...]:
    """The nearest and second-nearest centroid of each point, and both squared distances."""
    known = nearest, second
    near, far = (squared_distances(points, centroids.places[c]) for c in known)
    swap = (far < near) | ((far == near) & (second < nearest))
    best, rest = np.where(swap, second, nearest), np.where(swap, nearest, second)
    near, far = np.minimum(near, far), np.maximum(near, far)
    start, reach = best.copy(), np.sqrt(near)
    live = np.arange(len(points))
    for step in range(len(centroids.places)):
        other = centroids.order[start[live], step]
        inside = centroids.apart[start[live], other] <= reach[live] + np.sqrt(far[live]) + SLACK
        live, other = live[inside], other[inside]
        if not len(live):
            break
        new = (other != known[0][live]) & (other != known[1][live])
        at, other = live[new], other[new]
        distance = squared_distances(points[at], centroids.places[other])
        first = (distance < near[at]) | ((distance == near[at]) & (other < best[at]))
        between = ~first & (distance < far[at])
        i = at[first]
        far[i], rest[i] = near[i], best[i]
        near[i], best[i] = distance[first], other[first]
        far[at[between]], rest[at[between]] = distance[between], other[between]
    return best, rest, near, far


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _assigned(batch: pa.RecordBatch, centroids: Centroids) -> tuple[np.ndarray, ...]:
    """Points of a state batch with their centroids and bounds, brought up to date."""
    points = _matrix(batch.column("place"), len(batch))
    nearest, second, upper, lower = (batch.column(name).to_numpy(zero_copy_only=False).copy() for name in _NAMES[2:6])
    upper += centroids.moved[nearest]
    lower -= centroids.others_moved[nearest]
    open_ = np.flatnonzero(upper + SLACK >= np.maximum(lower, centroids.half_gap[nearest]))
    nearest[open_], second[open_], near, far = search(points[open_], nearest[open_], second[open_], centroids)
    upper[open_], lower[open_] = np.sqrt(near), np.sqrt(far)
    return points, nearest, second, upper, lower


def _round(state: DataFrame, centroids: Centroids) -> DataFrame:
    """The state after one assignment, and from each task a row with its sum and count of every cluster."""

    def assign(batches):
        k, size = centroids.places.shape
        sums = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            points, *found = _assigned(batch, centroids)
            for c in np.unique(found[0]):
                members = points[found[0] == c]
                sums[c] += [*members.sum(axis=0, dtype=np.int64), len(members)]
            yield pa.record_batch([batch.column("id"), batch.column("place"), *map(pa.array, found),
                                   pa.nulls(len(batch), pa.list_(pa.int64()))], names=_NAMES)
        kinds = [pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
        yield pa.record_batch([*(pa.nulls(1, kind) for kind in kinds), pa.array([sums.ravel()], pa.list_(pa.int64()))], names=_NAMES)

    return state.where("id is not null").drop("sums").mapInArrow(assign, _STATE)


def _means(state: DataFrame, old: np.ndarray) -> np.ndarray:
    """Centroids of the clusters in whole numbers, rounded down; an empty one stays."""
    totals = (state.where("sums is not null").select(F.posexplode("sums").alias("at", "part"))
              .groupBy("at").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect())  # one row a component
    sums = np.zeros(old.shape[0] * (old.shape[1] + 1), dtype=object)
    for row in totals:
        sums[row["at"]] = int(row["total"])
    new = old.copy()
    for c, (*total, count) in enumerate(sums.reshape(len(old), -1)):
        if count:
            new[c] = [x // count for x in total]
    return new


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Members ``(id_column, cluster, distance)`` and centroids ``(cluster, centroid)`` of k-means.

    A component ``x`` counts as the whole number ``floor(scale * x)``; distances are squared
    Euclidean.  The vectors whose ids have the least hashes under ``seed`` are the first
    centroids; then ``rounds`` times all vectors go to the nearest one, which moves to their
    mean, and last they are assigned once more.

    Left out are vectors without an id, with another number of components than ``size``, with
    a component that is null, infinite or no number, and those so far out (131,000 at the
    defaults) that squared distances would not fit 64 bits.  Repeated rows are vectors of their
    own.  With fewer vectors than ``clusters`` there are fewer clusters, and none for an empty table.
    """
    spark = vectors.sparkSession
    limit = isqrt((2**63 - 1) // size) // 2 - 1
    sound = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < limit))
    grid = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) == size) & sound).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("place"))
    pick = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = grid.orderBy(pick, "place").limit(clusters).collect()
    if not first:
        return (spark.createDataFrame([], f"{id_column} long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>"))
    places = np.array([row["place"] for row in first], dtype=np.int64)
    centroids = Centroids(places, np.zeros(len(places)))
    unknown = F.lit(float("inf"))
    state = stored(grid.select("id", "place", F.lit(0).alias("nearest"), F.lit(min(1, len(places) - 1)).alias("second"),
                               unknown.alias("upper"), (-unknown).alias("lower"), F.lit(None).cast("array<long>").alias("sums")), "vectors")
    for _ in range(rounds):
        before, state = state, stored(_round(state, centroids), "vectors")
        discard(before)
        places = _means(state, centroids.places)
        centroids = Centroids(places, np.sqrt(squared_distances(places, centroids.places)))

    def distances(batches):
        for batch in batches:
            points, nearest, *_ = _assigned(batch, centroids)
            exact = squared_distances(points, centroids.places[nearest])
            yield pa.record_batch([batch.column("id"), pa.array(nearest), pa.array(exact)], names=[id_column, "cluster", "distance"])

    members = state.where("id is not null").drop("sums").mapInArrow(distances, f"{id_column} long, cluster int, distance long")
    return members, spark.createDataFrame([(c, place) for c, place in enumerate(places.tolist())], "cluster int, centroid array<long>")
