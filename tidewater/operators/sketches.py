"""Approximate answers with bounded error: distinct counts, quantiles, heavy
hitters and reproducible samples.  All are single-pass, mergeable
aggregates or row-local filters, so they scale with the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``group``."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def quantiles(df: DataFrame, value: str, fractions: Sequence[float], names: Sequence[str],
              accuracy: int = 10000) -> DataFrame:
    """One row of approximate quantiles (rank error about 1/accuracy)."""
    q = F.percentile_approx(value, list(fractions), accuracy)
    return df.agg(q.alias("_q")).select(
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts are exact (one partially aggregated pass); the total is a scalar
    subquery, so nothing is collected."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(share) * total)


def unit_hash(cols: Sequence[Column], seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the given columns and seed."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def sample_lines(df: DataFrame, fraction: float, seed: int, identity: Sequence[Column]) -> DataFrame:
    """Keep each line independently with probability ``fraction``.

    The draw hashes the line's identity (file and row position for a file
    scan) with the seed, so the same input and seed give the same sample on
    any cluster layout, and repeated copies of a line are drawn separately.
    """
    return df.where(unit_hash(identity, seed) < F.lit(float(fraction)))
