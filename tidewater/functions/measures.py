"""Ratios that never fail on a zero or NULL divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL for a 0 or NULL divisor.

    Negative values pass and nothing is rounded or clamped.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def per_scale(numerator: Column | str, denominator: Column | str, scale: float) -> Column:
    """``(numerator / denominator) * scale``, divided first, NULL-safe."""
    return ratio(numerator, denominator) * F.lit(float(scale))
