"""Dashboard datasets over the golden table.

Each report is a function of the golden DataFrame.  "Latest month" filters
use an uncorrelated scalar subquery evaluated once; top-k uses sort+limit,
which Spark plans as a per-task top-k merged at the end (no global sort).
Ties at the cut are broken by name ascending, NULL last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.names import display_name, normalize_entity
from tidewater.operators.periods import latest_value
from tidewater.session import stored_once


def with_year(g: DataFrame) -> DataFrame:
    """Every golden row plus ``year``, the first four characters of the month."""
    return g.withColumn("year", F.substring("year_month", 1, 4))


def total(g: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the sum of a measure over every golden row."""
    return g.agg(F.sum(column).alias(alias))


def mean(g: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the unweighted mean of the non-NULL values of a column."""
    return g.agg(F.avg(column).alias(alias))


def top_cases(g: DataFrame, k: int = 10) -> DataFrame:
    """Highest cases per million in the latest month that has a named place
    with a positive rate; zero and negative rates may still rank."""
    named = F.col("country_norm").isNotNull()
    month = latest_value(g, "year_month", named & (F.col("cases_per_million") > 0))
    rows = g.where((F.col("year_month") == month) & named & F.col("cases_per_million").isNotNull())
    return (rows.select("country_norm", "cases_per_million")
            .orderBy(F.desc("cases_per_million"), F.asc_nulls_last("country_norm")).limit(k))


def deaths_snapshot(g: DataFrame, year: str = "2024") -> DataFrame:
    """Deaths per million of every row in the year's last month with any
    death rate; NULL places and zero rates included."""
    has_rate = F.col("deaths_per_million").isNotNull()
    month = latest_value(g, "year_month", F.col("year_month").startswith(str(year)) & has_rate)
    rows = g.where((F.col("year_month") == month) & has_rate)
    return rows.select(display_name("country_norm").alias("country"), "deaths_per_million")


def top_deaths(g: DataFrame, year: str = "2024", k: int = 10) -> DataFrame:
    """The ``k`` highest rows of :func:`deaths_snapshot`."""
    return (deaths_snapshot(g, year)
            .orderBy(F.desc("deaths_per_million"), F.asc_nulls_last("country")).limit(k))


def yearly_peak(g: DataFrame, through: str = "2024") -> DataFrame:
    """Greatest cumulative cases per place and year, years up to ``through``
    compared as text."""
    y = with_year(g)
    return (y.where(F.col("year").isNotNull() & (F.col("year") <= str(through)))
            .groupBy("country_norm", "year")
            .agg(F.max("final_cumulative_cases").alias("max_cumulative_cases")))


def deaths_by_country(g: DataFrame, year: str = "2024") -> DataFrame:
    """Sum of :func:`deaths_snapshot` rates per display name."""
    return (deaths_snapshot(g, year).groupBy("country")
            .agg(F.sum("deaths_per_million").alias("sum_deaths_per_million")))


def unmatched_entities(g: DataFrame, names: DataFrame, name_column: str = "name_en") -> DataFrame:
    """Display names of golden rows that equal no name in ``names`` exactly,
    with how many golden rows carry each."""
    shown = (g.select(display_name("country_norm").alias("country"))
             .where(F.col("country").isNotNull())
             .groupBy("country").agg(F.count(F.lit(1)).alias("golden_rows")))
    known = names.select(F.col(name_column).alias("country")).distinct()
    return shown.join(known, "country", "left_anti")


def rates_by_shape(g: DataFrame, shapes: DataFrame, aliases: Mapping[str, str], year: str = "2024") -> DataFrame:
    """Every map shape with its place and the place's rate in the month that
    :func:`deaths_snapshot` shows; NULL where golden has none."""
    has_rate = F.col("deaths_per_million").isNotNull()
    month = latest_value(g, "year_month", F.col("year_month").startswith(str(year)) & has_rate)
    shown = g.withColumn("_rate", F.when(F.col("year_month") == month, F.col("deaths_per_million")))
    places = shown.where(F.col("country_norm").isNotNull()).groupBy("country_norm").agg(F.max("_rate").alias("deaths_per_million"))
    named = shapes.select("shape_id", "name_en", "iso_a3", normalize_entity("name_en", aliases).alias("_name"))
    return named.join(places, F.col("_name") == F.col("country_norm"), "left").select(
        "shape_id", "name_en", "iso_a3", "country_norm", "deaths_per_million")


def widget_values(g: DataFrame, year: str = "2024", k: int = 10,
                  of_months: Callable[[set[str]], DataFrame] | None = None) -> DataFrame:
    """``widget, country, year, value``: all that the seven dashboard widgets draw.

    One pass computes the totals, the yearly peaks and which months are the latest to show.  ``of_months``
    then reads the golden rows of these months."""
    def rows(widget: str, df: DataFrame, value: str, country: str | None = None, by_year: bool = False) -> DataFrame:
        return df.select(F.lit(widget).alias("widget"), (F.col(country) if country else F.lit(None).cast("string")).alias("country"),
                         (F.col("year") if by_year else F.lit(None).cast("string")).alias("year"), F.col(value).cast("double").alias("value"))

    month = F.col("year_month")
    shows = {"cases": F.col("country_norm").isNotNull() & (F.col("cases_per_million") > 0),
             "deaths": month.startswith(year) & F.col("deaths_per_million").isNotNull()}
    sums = stored_once(with_year(g).groupingSets([[], ["country_norm", "year"]], "country_norm", "year").agg(
        F.grouping_id().alias("_set"), F.sum("final_new_cases").alias("cases"), F.sum("final_new_deaths").alias("deaths"), F.avg("case_fatality_rate").alias("cfr"),
        F.max("final_cumulative_cases").alias("peak"), *[F.max(F.when(test, month)).alias(f"latest_{name}") for name, test in shows.items()]))
    whole, yearly = sums.where("_set > 0"), sums.where((F.col("_set") == 0) & (F.col("year") <= year))
    latest = {m for m in whole.select("latest_cases", "latest_deaths").first() or () if m}
    shown = stored_once(of_months(latest) if of_months else g.where(month.isin(sorted(latest))))
    parts = [
        rows("total_cases", whole, "cases"),
        rows("total_deaths", whole, "deaths"),
        rows("avg_case_fatality", whole, "cfr"),
        rows("cumulative_by_year", yearly, "peak", "country_norm", by_year=True),
        rows("top_cases", top_cases(shown, k), "cases_per_million", "country_norm"),
        rows("top_deaths", top_deaths(shown, year, k), "deaths_per_million", "country"),
        rows("deaths_map", deaths_by_country(shown, year), "sum_deaths_per_million", "country"),
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_datasets(g: DataFrame, year: str = "2024", k: int = 10) -> dict[str, DataFrame]:
    """The seven dashboard datasets, by name."""
    return {
        "summary": with_year(g),
        "total_cases": total(g, "final_new_cases", "total_cases"),
        "total_deaths": total(g, "final_new_deaths", "total_deaths"),
        "avg_cfr": mean(g, "case_fatality_rate", "avg_cfr"),
        "top_cases_per_million": top_cases(g, k),
        "deaths_map": deaths_snapshot(g, year),
        "top_deaths_per_million": top_deaths(g, year, k),
    }
