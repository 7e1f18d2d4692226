"""Per-place series analytics.

Raw lines are first aggregated to one row per place and day (or month) with
partial aggregation, so every window below runs over a place's calendar —
a few thousand rows at most — however many lines a busy reporter sends.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.measures import ratio
from tidewater.operators.periods import with_keys
from tidewater.presets import FeedSpec


def daily(lines: DataFrame, spec: FeedSpec, aliases: Mapping[str, str], **aggs) -> DataFrame:
    """One row per named place and valid day with the given aggregates."""
    keyed = (with_keys(lines, spec, aliases, "day")
             .where(F.col("country_norm").isNotNull() & F.col("day").isNotNull()))
    return keyed.groupBy("country_norm", "day").agg(*[c.alias(n) for n, c in aggs.items()])


def regressions(day_values: DataFrame, value: str) -> DataFrame:
    """Days whose value falls below the place's previous day with a value."""
    w = Window.partitionBy("country_norm").orderBy("day")
    v = day_values.where(F.col(value).isNotNull())
    prev = v.select("country_norm", "day", F.col(value).alias("cumulative_cases"),
                    F.lag("day").over(w).alias("previous_day"),
                    F.lag(value).over(w).alias("previous_cumulative_cases"))
    return (prev.where(F.col("cumulative_cases") < F.col("previous_cumulative_cases"))
            .select("country_norm", "day", "previous_day", "cumulative_cases", "previous_cumulative_cases",
                    (F.col("previous_cumulative_cases") - F.col("cumulative_cases")).alias("drop")))


def trailing_mean(day_values: DataFrame, value: str, days: int = 7, exclude_today: bool = False):
    """(count, mean) Columns of the place's non-NULL ``value`` over the
    calendar days ``day-(days-1)..day`` (or ``day-days..day-1``)."""
    order = F.unix_date("day")
    w = Window.partitionBy("country_norm").orderBy(order)
    w = w.rangeBetween(-days, -1) if exclude_today else w.rangeBetween(-(days - 1), 0)
    n = F.count(value).over(w)
    mean = F.try_divide(F.sum(value).over(w).cast("double"), n.cast("double"))
    return n, mean


def flow_drift(months: DataFrame) -> DataFrame:
    """Summed flows against the change of the running total since the
    place's previous month that has one."""
    m = months.where(F.col("country_norm").isNotNull() & F.col("year_month").isNotNull())
    w = Window.partitionBy("country_norm").orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("who_cumulative_cases").isNotNull(),
                         F.struct(F.col("year_month").alias("m"), F.col("who_cumulative_cases").alias("c"))),
                  ignorenulls=True).over(w)
    p = m.select("*", prev.alias("_prev"))
    change = F.col("who_cumulative_cases") - F.col("_prev.c")
    return (p.where(F.col("who_new_cases").isNotNull() & F.col("who_cumulative_cases").isNotNull()
                    & F.col("_prev").isNotNull())
            .select("country_norm", "year_month", F.col("_prev.m").alias("previous_month"),
                    F.col("who_new_cases").alias("flow_sum"), change.alias("cumulative_change"),
                    (F.col("who_new_cases") - change).alias("drift")))


def _month_start(c: str):
    return F.to_date(F.concat(F.col(c), F.lit("-01")))


def month_over_month(g: DataFrame, value: str = "final_new_cases") -> DataFrame:
    """Each named place-month with the previous calendar month's value
    (gaps not bridged) and the growth ratio."""
    rows = g.where(F.col("country_norm").isNotNull() & F.col("year_month").isNotNull()) \
        .select("country_norm", "year_month", value)
    prev = rows.select("country_norm",
                       F.date_format(F.add_months(_month_start("year_month"), 1), "yyyy-MM").alias("year_month"),
                       F.col(value).alias("prev_new_cases"))
    j = rows.join(prev, ["country_norm", "year_month"], "left")
    return j.select("country_norm", "year_month", value, "prev_new_cases",
                    (ratio(value, "prev_new_cases") - F.lit(1.0)).alias("growth"))


def league_table(g: DataFrame, value: str = "cases_per_million") -> DataFrame:
    """Rank within each month (ties share a rank) and places per month."""
    rows = g.where(F.col("country_norm").isNotNull() & F.col("year_month").isNotNull()
                   & F.col(value).isNotNull())
    w = Window.partitionBy("year_month").orderBy(F.desc(value))
    return rows.select("year_month", "country_norm", value,
                       F.rank().over(w).cast("int").alias("rank"),
                       F.count(F.lit(1)).over(Window.partitionBy("year_month")).cast("int")
                       .alias("places_in_month"))


def peak_month(g: DataFrame, value: str = "final_new_cases") -> DataFrame:
    """Per place: the month with the greatest value (earliest on ties)."""
    rows = g.where(F.col("country_norm").isNotNull() & F.col("year_month").isNotNull()
                   & F.col(value).isNotNull())
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col("year_month").alias("m")))
    return (rows.groupBy("country_norm")
            .agg(best.alias("_b"), F.max(value).alias("peak_new_cases"), F.count(F.lit(1)).alias("months"))
            .select("country_norm", F.col("_b.m").alias("peak_month"), "peak_new_cases", "months"))


def first_positive(g: DataFrame, value: str = "final_cumulative_cases") -> DataFrame:
    """Per place: the earliest month with a positive value."""
    rows = g.where(F.col("country_norm").isNotNull() & F.col("year_month").isNotNull()
                   & (F.col(value) > 0))
    first = F.min(F.struct("year_month", value, "data_sources"))
    return (rows.groupBy("country_norm").agg(first.alias("_f"))
            .select("country_norm", F.col("_f.year_month").alias("first_month"),
                    F.col(f"_f.{value}").alias("first_cumulative_cases"),
                    F.col("_f.data_sources").alias("data_sources")))


def month_gaps(g: DataFrame) -> DataFrame:
    """Calendar months missing strictly between a place's first and last month."""
    rows = g.where(F.col("country_norm").isNotNull() & F.col("year_month").isNotNull()) \
        .select("country_norm", "year_month")
    span = rows.groupBy("country_norm").agg(F.min("year_month").alias("lo"), F.max("year_month").alias("hi"))
    months = span.select("country_norm", F.explode(F.sequence(
        _month_start("lo"), _month_start("hi"), F.expr("INTERVAL 1 MONTH"))).alias("_d"))
    every = months.select("country_norm", F.date_format("_d", "yyyy-MM").alias("missing_month"))
    present = rows.select("country_norm", F.col("year_month").alias("missing_month")).distinct()
    return every.join(present, ["country_norm", "missing_month"], "left_anti")


def waves(weeks: DataFrame) -> DataFrame:
    """Runs of consecutive weeks with more new cases than the place's mean week."""
    place = Window.partitionBy("country_norm")
    known = weeks.where(F.col("country_norm").isNotNull() & F.col("new_cases").isNotNull()).select("country_norm", "week_start", "new_cases")
    # whole numbers, so that equal weeks are never above their mean
    high = known.withColumn("_n", F.count(F.lit(1)).over(place)).withColumn("_sum", F.sum("new_cases").over(place)).where("new_cases * _n > _sum")
    nth = F.row_number().over(place.orderBy("week_start"))
    runs = high.withColumn("_run", F.date_sub("week_start", nth * 7))
    return runs.groupBy("country_norm", "_run").agg(
        F.min("week_start").alias("start_week"), F.max("week_start").alias("end_week"), F.count(F.lit(1)).cast("int").alias("weeks"),
        F.sum("new_cases").alias("new_cases"),
        F.max_by("week_start", F.struct("new_cases", -F.unix_date("week_start"))).alias("peak_week"),
        F.max("new_cases").alias("peak_new_cases")).drop("_run")


# --- series without gaps --------------------------------------------------------

def complete_days(totals: DataFrame) -> DataFrame:
    """``country_norm, day, cumulative_cases, new_cases, known``: every day between a place's first and last known total.

    ``totals`` holds one row per place and day with its known ``total``.  Days between two known ones lie on the straight line
    between their totals."""
    place = Window.partitionBy("country_norm")
    before = totals.select("country_norm", "day", F.col("total").cast("double").alias("total"),
                           F.lag("day").over(place.orderBy("day")).alias("_day"), F.lag("total").over(place.orderBy("day")).cast("double").alias("_total"))
    gap = F.date_diff("day", "_day")
    steps = F.when(F.col("_day").isNull(), F.array(F.lit(0))).otherwise(F.sequence(1 - gap, F.lit(0)))
    rows = before.select("*", gap.alias("_gap"), F.explode(steps).alias("_step"))
    slope = (F.col("total") - F.col("_total")) / F.col("_gap")
    known = F.col("_step") == 0
    return rows.select("country_norm", F.date_add("day", F.col("_step")).alias("day"),
                       F.when(known, F.col("total")).otherwise(F.col("total") + slope * F.col("_step")).alias("cumulative_cases"),
                       slope.alias("new_cases"), known.alias("known"))


# --- late deliveries ---------------------------------------------------------------

def nowcast(cases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``region, year_month, reported, estimate, settled``: what recent months will show once late deliveries are in.

    ``cases`` holds ``region, day, received_at, New_cases``.  Lines received before ``as_of``, a month's start, show how much a month's count grew from
    one delay to the next; an unsettled month is raised by the growth that it still has before it."""
    months = lambda day: F.year(day) * 12 + F.month(day) - 1
    last = as_of.year * 12 + as_of.month - 2
    rows = cases.select("region", months("day").alias("month"), F.greatest(months("received_at") - months("day"), F.lit(0)).alias("delay"),
                        (F.col("received_at") < F.lit(as_of)).alias("used"), "New_cases")
    counts = rows.groupBy("region", "month", "delay", "used").agg(F.coalesce(F.sum("New_cases"), F.lit(0)).alias("cases"))
    reported = F.sum(F.when(F.col("used"), F.col("cases")))
    by_delay = F.map_from_entries(F.collect_list(F.when(F.col("used"), F.struct("delay", "cases"))))
    state = counts.groupBy("region", "month").agg(reported.alias("reported"), F.sum("cases").alias("settled"), by_delay.alias("_by_delay"))
    state = state.where(F.col("reported").isNotNull() & (F.col("month") <= last)).withColumn("_age", F.lit(last) - F.col("month"))
    # N(m, d): the month's cases with a delay of at most d
    each = state.select("region", "month", "_by_delay", F.explode(F.sequence(F.lit(0), F.col("_age"))).alias("delay"))
    order = Window.partitionBy("region", "month").orderBy("delay")
    so_far = F.sum(F.coalesce(F.try_element_at("_by_delay", F.col("delay")), F.lit(0))).over(order)
    grown = each.select("region", "month", "delay", so_far.alias("_to")).withColumn("_from", F.lag("_to").over(order))
    growth = grown.where("delay > 0").groupBy("region", "delay").agg(F.sum("_to").alias("_to"), F.sum("_from").alias("_from"))
    growth = growth.select("region", "delay", F.when(F.col("_from") > 0, F.col("_to") / F.col("_from")).otherwise(F.lit(1.0)).alias("factor"))
    factors = growth.groupBy("region").agg(F.sort_array(F.collect_list(F.struct("delay", "factor"))).alias("_factors")).withColumnRenamed("region", "_region")
    ahead = F.filter("_factors", lambda f: f["delay"] > F.col("_age"))
    estimate = F.aggregate(F.coalesce(ahead, F.array().cast("array<struct<delay:int,factor:double>>")), F.col("reported").cast("double"), lambda total, f: total * f["factor"])
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return state.join(factors, F.col("region").eqNullSafe(F.col("_region")), "left").select(
        "region", name.alias("year_month"), "reported", estimate.alias("estimate"), "settled")
