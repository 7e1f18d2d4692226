"""Latest-wins upserts keyed by place and day.

A merge is an aggregation over the union of the current table and the new
lines: per key, the row with the greatest arrival time wins.  Ties are
broken by comparing the whole row, so all values always come from one line
and replaying a delivery leaves the table unchanged.  Rows are
dealt by key first: a place-day has few revisions, so there is little to merge before the shuffle, and comparing
whole rows means sorting them, which every task then does for its own keys alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` (then the
    greatest whole row), all values from that row."""
    values = [c for c in rows.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in values])).alias("_best")
    return rows.repartition(*keys).groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in values], F.col(f"_best.{order}").alias(order))


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 order: str = "received_at") -> DataFrame:
    """The current table after merging a batch of rows of the same columns."""
    columns = batch.columns
    rows = batch if current is None else current.select(*columns).unionByName(batch)
    return latest_per_key(rows, keys, order).select(*columns)
