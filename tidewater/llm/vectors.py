"""Exact sums over tables of vectors, and the principal axes that follow from them.

Vectors are handled as whole numbers, so every sum is exact and doesn't depend on the order of rows.
Each task adds up its own rows; Spark adds up the tasks' sums by cell, and only the totals (one number for
each pair of dimensions) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums of products below this are exact in doubles.
_EXACT = 1 << 53


def usable(vector: str, scale: int, largest: int) -> Column:
    """True for vectors with at least one entry, no null or non-finite one and none that exceeds ``largest`` when scaled."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * scale > largest)
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * value)`` as whole numbers."""
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def totals(rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], size: int) -> list[int]:
    """Exact sums of ``size`` whole numbers that ``partial`` gives for each batch of rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=object)
        for batch in batches:
            if batch.num_rows:
                total += partial(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))], ["cell", "value"])

    found = rows.mapInArrow(run, "cell int, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    sums = dict(found)
    return [int(sums.get(cell, 0)) for cell in range(size)]


def products(values: np.ndarray) -> np.ndarray:
    """Exact ``values.T @ values`` for whole numbers, as Python integers."""
    width = values.shape[1]
    largest = int(np.abs(values).max(initial=0))
    total = np.zeros((width, width), dtype=object)
    if largest * largest >= _EXACT:
        values = values.astype(object)
        return total + values.T @ values
    step = max(1, (_EXACT - 1) // max(1, largest * largest))
    for start in range(0, len(values), step):
        block = values[start:start + step].astype(np.float64)
        total += (block.T @ block).astype(np.int64)
    return total


class Moments:
    """Number, sums and centred scatter of a table of whole-number vectors."""

    def __init__(self, rows: DataFrame, column: str, width: int, scale: int):
        found = totals(rows, lambda batch: np.append(scaled(matrix(batch, column, width), scale).sum(axis=0), batch.num_rows), width + 1)
        self.count, self.sums = found[-1], found[:-1]
        #: Whole numbers nearest to the means: centring by them keeps products small and exact.
        self.centre = centre = np.array([(2 * s + self.count) // (2 * self.count) if self.count else 0 for s in self.sums], dtype=np.int64)
        #: What the sums still are after centring.
        self.rest = [s - self.count * int(c) for s, c in zip(self.sums, centre, strict=True)]
        cells = totals(rows, lambda batch: products(scaled(matrix(batch, column, width), scale) - centre).ravel(), width * width)
        n, rest = self.count, self.rest
        #: Sum of products of deviations from the exact means, rounded once.
        self.scatter = np.array([[(n * cells[i * width + j] - rest[i] * rest[j]) / n if n else 0.0 for j in range(width)] for i in range(width)])


def _pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``, one column for each independent dimension.

    The largest remaining diagonal entry comes first; taken in that order, the rows are triangular."""
    left = scatter.diagonal().copy()
    least = left.max(initial=0) * len(left) * np.finfo(float).eps
    factor, taken = np.zeros_like(scatter), []
    for k in range(len(left)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[taken] = 0
        factor[:, k] = column
        left -= column * column
        taken.append(pivot)
        left[taken] = 0
    return factor


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues of ``scatter``, falling, and their unit eigenvectors as columns.

    One-sided Jacobi turns pairs of columns of the triangular factor until all are at right angles.  Their
    squared norms are then the eigenvalues and their directions the eigenvectors, each to full relative precision."""
    factor = _pivoted_cholesky(scatter)
    if factor.shape[1] % 2:
        factor = np.hstack([factor, np.zeros((len(factor), 1))])
    order, half = np.arange(factor.shape[1]), factor.shape[1] // 2
    turning = half > 0
    while turning:
        turning = False
        for _ in range(max(1, len(order) - 1)):  # every pair meets once, half of the columns at a time
            first, second = order[:half], order[half:][::-1]
            a, b = factor[:, first], factor[:, second]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            turning |= bool(turn.any())
            ratio = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            factor[:, first], factor[:, second] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order[1:] = np.roll(order[1:], 1)
    values = (factor * factor).sum(axis=0)
    falling = [k for k in np.argsort(-values, kind="stable") if values[k] > 0]
    return values[falling], factor[:, falling] / np.sqrt(values[falling])
