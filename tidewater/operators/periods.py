"""Daily lines to place-periods.

Keys are computed per line with built-in expressions, then one
``groupBy().agg()`` rolls the lines up.  Spark aggregates partially on the map
side before the shuffle, so a place holding a large share of the lines sends
one partial row per task, not its lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import month_key, strict_date, week_start
from tidewater.functions.names import normalize_entity
from tidewater.presets import FeedSpec, Measure

ENTITY = "country_norm"
MONTH = "year_month"


def observation_day(spec: FeedSpec) -> Column:
    """The observation day of a line: strict parse of text, or the date itself."""
    return strict_date(spec.date) if spec.date_is_text else F.col(spec.date)


def with_keys(df: DataFrame, spec: FeedSpec, aliases: Mapping[str, str],
              period: str = "month") -> DataFrame:
    """Add ``country_norm`` and the period key (``year_month``, ``day`` or
    ``week_start``) to every line; bad days give a NULL period, never an error."""
    day = observation_day(spec)
    if period == "month":
        pkey = month_key(day).alias(MONTH)
    elif period == "day":
        pkey = day.alias("day")
    elif period == "week":
        pkey = week_start(day).alias("week_start")
    else:
        raise ValueError(f"unknown period {period!r}")
    return df.select("*", normalize_entity(spec.entity, aliases).alias(ENTITY), pkey)


def measure_agg(m: Measure, source: Column | None = None) -> Column:
    """Aggregate of one measure; NULLs ignored, all-NULL gives NULL."""
    col = F.col(m.source) if source is None else source
    if m.how == "sum":
        return F.sum(col).alias(m.out)
    if m.how == "max":
        return F.max(col).alias(m.out)
    if m.how == "avg":
        return F.avg(col).alias(m.out)
    raise ValueError(f"unknown aggregation {m.how!r}")


def rollup(keyed: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """One row per distinct key tuple (NULLs group together) with each measure
    rolled up by its rule; repeated and revised lines all count."""
    return keyed.groupBy(*keys).agg(*[measure_agg(m) for m in measures])


def to_periods(df: DataFrame, spec: FeedSpec, aliases: Mapping[str, str],
               period: str = "month") -> DataFrame:
    """Roll a feed's daily lines up to place-months (or days / weeks)."""
    pkey = {"month": MONTH, "day": "day", "week": "week_start"}[period]
    cols = [ENTITY, pkey] + sorted({m.source for m in spec.measures})
    keyed = with_keys(df, spec, aliases, period).select(*cols)
    return rollup(keyed, [ENTITY, pkey], spec.measures)


def latest_value(df: DataFrame, column: str, eligible: Column) -> Column:
    """Lazy scalar: the greatest ``column`` among rows meeting ``eligible``.

    Runs as an uncorrelated scalar subquery computed once; nothing is
    collected to the driver.
    """
    return df.where(eligible).agg(F.max(column)).scalar()


def at_latest(df: DataFrame, column: str, eligible: Column) -> DataFrame:
    """Rows whose ``column`` equals the greatest eligible value (none if
    no row is eligible)."""
    return df.where(F.col(column) == latest_value(df, column, eligible))
