"""Whitening of embeddings: uncorrelated coordinates of unit variance.

The centred scatter of all vectors is summed exactly in whole numbers.  A pivoted Cholesky factorisation and
one-sided Jacobi rotations on the triangular factor give its principal axes (see :mod:`tidewater.llm.vectors`).
Each vector is then projected on the leading axes and divided by their standard deviations.  Finally, the
covariance of the written result is measured, so that the result carries its own error.

Defined results for odd input: a null or empty vector, or one with a null or non-finite entry or one
above 2**40 after scaling, is left out; so are vectors of another length than the most common one (of equally
common ones, the longer).  Rows that repeat an id are each whitened.  Directions without variance give no component, so
a table of equal vectors, or an empty one, gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import staged
from tidewater.llm.vectors import Moments, matrix, principal_axes, scaled, usable

_LARGEST = 1 << 40
_COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _deviations(values: np.ndarray, moments: Moments) -> list[int | None]:
    """Exact squared distances from the sums, each vector times the number of rows; null above a long."""
    n, rest = moments.count, moments.rest
    rough = ((values * float(n) - np.array(rest, dtype=float)) ** 2).sum(axis=1)
    small = rough < 2.0 ** 62
    exact = ((np.where(small[:, None], values, 0) * n - np.array(rest, dtype=np.int64)) ** 2).sum(axis=1).tolist() if small.any() else [0] * len(values)
    for k in np.flatnonzero(~small):
        found = sum((n * int(v) - r) ** 2 for v, r in zip(values[k], rest, strict=True)) if rough[k] < 2.0 ** 64 else 1 << 64
        exact[k] = found if found < 1 << 63 else None
    return exact


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, scale: int = 1024) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    ``vec_id, component, n, deviation, whitened, explained, identity_error``: the number of vectors; the vector's
    squared distance from the mean in whole numbers of ``1 / scale``, times ``n`` squared; its whitened
    coordinate; the component's share of the total variance; and the greatest entry by which the covariance of
    all whitened coordinates differs from the identity."""
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector_col, scale, _LARGEST)).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], _COLUMNS)
    width = common["width"]
    rows = rows.where(F.size("vector") == width)
    moments = Moments(rows, "vector", width, scale)
    variances, axes = principal_axes(moments.scatter / moments.count)
    kept = min(components, len(variances))
    if not kept:
        return spark.createDataFrame([], _COLUMNS)
    mean = np.array([r / moments.count for r in moments.rest])
    project = axes[:, :kept] / np.sqrt(variances[:kept])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scaled(matrix(batch, "vector", width), scale) - moments.centre
            white = pa.FixedSizeListArray.from_arrays(pa.array(((values - mean) @ project).ravel()), kept).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(_deviations(values, moments), pa.int64()), white], ["vec_id", "deviation", "white"])

    white = staged(rows.mapInArrow(run, "vec_id long, deviation long, white array<double>"), "whitened")
    shares = F.array(*[F.lit(float(v)) for v in variances[:kept] / np.trace(moments.scatter) * moments.count])
    rows = white.select("vec_id", F.lit(moments.count).cast("long").alias("n"), "deviation", F.posexplode("white").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                       F.lit(_identity_error(white, kept, moments.count)).alias("identity_error"))


def _identity_error(white: DataFrame, width: int, count: int) -> float:
    """Greatest absolute entry of the covariance of ``white`` minus the identity."""
    def sums(of: list) -> np.ndarray:
        return np.array(white.agg(F.array(*[F.sum(column) for column in of])).first()[0]) / count

    mean = sums([F.get("white", F.lit(i)) for i in range(width)])
    centred = [F.get("white", F.lit(i)) - float(mean[i]) for i in range(width)]
    cells = sums([centred[i] * centred[j] for i in range(width) for j in range(width)])
    return float(np.abs(cells.reshape(width, width) - np.eye(width)).max())
