"""Centroid clustering of embeddings in whole numbers, with a filter in rotated coordinates.

Vectors are rounded down to whole numbers, so distances, sums and centroids are exact and every run gives
the same clusters.  Each vector is stored with its leading coordinates along the principal axes and the norm of what they
leave out.  For a vector and a centroid, the squared distance between the leading coordinates plus the squared
difference of the two norms never exceeds their true squared distance.  So most centroids are ruled out
by a few numbers, and only the rest are compared in full.

Tasks send one sum per cluster and dimension in each round; the driver holds the centroids alone.

Defined results for odd input: a null vector, or one of another length, or with a null or non-finite entry or one above
2**27 after scaling, is left out.  Of equally near centroids the one with the smaller number wins.  Rows that
repeat an id are each assigned; a null id counts as empty text in the choice of first centroids.  With fewer vectors than
clusters, each is a first centroid.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import staged
from tidewater.llm.vectors import Moments, matrix, principal_axes, scaled, totals, usable

#: Squared distances of so large entries still fit a long, up to 128 dimensions.
_LARGEST = 1 << 27


class _Filter:
    """Finds the nearest centroid of each vector."""

    def __init__(self, centroids: np.ndarray, centre: np.ndarray, axes: np.ndarray, leading: int):
        self.centroids = centroids
        self.leading, self.rest = _rotated(centroids, centre, axes, leading)
        self.size = (self.leading ** 2).sum(axis=1) + self.rest ** 2

    def nearest(self, values: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest centroid, for each row of whole numbers."""
        bound = (rest[:, None] - self.rest) ** 2
        for k in range(leading.shape[1]):
            bound += (leading[:, k, None] - self.leading[:, k]) ** 2
        # far more than rounding can add
        bound -= 1e-9 * (self.size + ((leading ** 2).sum(axis=1) + rest ** 2)[:, None]) + 1e-9
        best = bound.argmin(axis=1)
        distance = ((values - self.centroids[best]) ** 2).sum(axis=1)
        for number, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((bound[:, number] <= distance) & (best != number))
            found = ((values[rows] - centroid) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
            best[rows[closer]], distance[rows[closer]] = number, found[closer]
        return best, distance


def _rotated(values: np.ndarray, centre: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates along the axes, and the norm of the others."""
    turned = (values - centre) @ axes
    return turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1))


def _all_axes(scatter: np.ndarray) -> np.ndarray:
    """The principal axes, completed to a whole rotation where the vectors don't vary."""
    found = principal_axes(scatter)[1]
    return np.hstack([found, np.linalg.svd(found, full_matrices=True)[0][:, found.shape[1]:]]) if found.size else np.eye(len(scatter))


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64, clusters: int = 8,
            rounds: int = 10, scale: int = 1024, seed: int = 3, leading: int = 8) -> DataFrame:
    """One row per vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    The first centroids are the vectors whose ``<seed>:<id>`` has the smallest SHA-256.  Each round assigns every
    vector to its nearest centroid and moves the centroids to the rounded-down means of their vectors."""
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector_col, scale, _LARGEST) & (F.size(vector_col) == width)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r["vector"] for r in rows.orderBy(drawn, "vector").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = scaled(np.array(first), scale)
    moments = Moments(rows, "vector", width, scale)
    centre, axes = moments.centre, _all_axes(moments.scatter)

    def rotate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scaled(matrix(batch, "vector", width), scale)
            coordinates, rest = _rotated(values, centre, axes, leading)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(part.ravel()), part.shape[1]).cast(pa.list_(kind))
                     for part, kind in ((values.astype(np.int32), pa.int32()), (coordinates, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *lists, pa.array(rest)], ["vec_id", "whole", "leading", "rest"])

    stored = staged(rows.mapInArrow(rotate, "vec_id long, whole array<int>, leading array<double>, rest double"), "rotated")

    def assigned(batch: pa.RecordBatch, search: _Filter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = matrix(batch, "whole", width).astype(np.int64)
        return values, *search.nearest(values, matrix(batch, "leading", search.leading.shape[1]), batch.column("rest").to_numpy())

    for _ in range(rounds):
        search = _Filter(centroids, centre, axes, leading)

        def sums(batch: pa.RecordBatch, search: _Filter = search) -> np.ndarray:
            values, best, _ = assigned(batch, search)
            found = np.zeros((len(search.centroids), width + 1), dtype=np.int64)
            for number in np.unique(best):
                members = values[best == number]
                found[number] = [*members.sum(axis=0), len(members)]
            return found.ravel()

        found = np.array(totals(stored.select("whole", "leading", "rest"), sums, centroids.size + len(centroids)), dtype=object).reshape(len(centroids), width + 1)
        moved = np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old for row, old in zip(found, centroids.tolist(), strict=True)], dtype=np.int64)
        if (moved == centroids).all():
            break  # all further rounds would repeat this one
        centroids = moved
    search = _Filter(centroids, centre, axes, leading)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assigned(batch, search)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    result = staged(stored.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    inertia = {r["cluster"]: r["inertia"] for r in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    each = lambda values, kind: F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster"))
    return result.select("vec_id", "cluster", "distance", each([inertia.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), each(digests, "string").alias("centroid_sha256"))
