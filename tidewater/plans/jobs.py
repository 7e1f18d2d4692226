"""Runnable jobs over a folder of delivered-line tables.

Every job takes a Spark session and the folder holding the landed feed
tables (``who_daily``, ``hist_series``, ``feed_files``, ``name_aliases``,
``map_names`` as ``<name>.parquet``) and returns a lazy DataFrame.  Jobs that
maintain tables also take the table root (default: the session's warehouse
folder) and the environment name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import layers, reports
from tidewater.plans.incremental import known_loads, mark_touched, take_in, update_golden, update_silver
from tidewater.presets import COVID, HIST_SERIES, WHO_DAILY, Preset
from tidewater.session import stored_once
from tidewater.sources.feeds import read_delivered_csv, read_lines, read_table
from tidewater.sources.tables import Environment, find_version, read_layer, replace_table, warehouse_root


def environment(spark: SparkSession, root: str | None = None, env: str | None = None) -> Environment:
    """The named environment; without a name, a new one for this run alone, so
    that runs at the same time or over other input never share tables."""
    return Environment(root or warehouse_root(spark), env or f"run_{uuid.uuid4().hex}")


def feed_lines(spark: SparkSession, data_dir: str, preset: Preset = COVID) -> dict[str, DataFrame]:
    return {spec.name: read_lines(spark, data_dir, spec) for spec in preset.feeds}


def golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows computed from the delivered lines, without writing tables."""
    return layers.golden(feed_lines(spark, data_dir))


def golden_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows materialised once in the shared checkpoint folder.

    Reports that read golden twice (a latest-month subquery and the rows
    themselves, or a self-join) would otherwise scan and roll up every
    delivered line twice; golden has one row per place-month, so storing it
    is cheap next to a second pass over the lines."""
    return stored_once(golden(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.unified(feed_lines(spark, data_dir))


# --- layer jobs -----------------------------------------------------------

def ingest_who_daily(spark: SparkSession, data_dir: str, root: str | None = None,
                     env: str | None = None) -> DataFrame:
    """Land every primary-feed line in bronze; returns the bronze rows."""
    e = environment(spark, root, env)
    layers.ingest(read_lines(spark, data_dir, WHO_DAILY), WHO_DAILY, e)
    return layers.read_bronze(spark, e, WHO_DAILY)


def ingest_hist_series(spark: SparkSession, data_dir: str, root: str | None = None,
                       env: str | None = None) -> DataFrame:
    """Land every secondary-feed line in bronze; returns the bronze rows."""
    e = environment(spark, root, env)
    layers.ingest(read_lines(spark, data_dir, HIST_SERIES), HIST_SERIES, e)
    return layers.read_bronze(spark, e, HIST_SERIES)


def build_covid_unified(spark: SparkSession, data_dir: str, root: str | None = None,
                        env: str | None = None) -> DataFrame:
    """Land both feeds, replace the silver table; returns the silver rows."""
    e = environment(spark, root, env)
    for spec in COVID.feeds:
        layers.ingest(read_lines(spark, data_dir, spec), spec, e)
    update_silver(spark, e)
    return read_layer(spark, e, "silver", COVID.silver_table)


def build_covid_summary(spark: SparkSession, data_dir: str, root: str | None = None,
                        env: str | None = None) -> DataFrame:
    """Rebuild silver and replace the golden table; returns the golden rows."""
    e = environment(spark, root, env)
    for spec in COVID.feeds:
        layers.ingest(read_lines(spark, data_dir, spec), spec, e)
    update_silver(spark, e)
    update_golden(spark, e)
    return read_layer(spark, e, "golden", COVID.golden_table)


def refresh_all_layers(spark: SparkSession, data_dir: str, root: str | None = None,
                       env: str = "dev") -> DataFrame:
    """Rebuild all four tables of one environment; returns the golden rows."""
    e = environment(spark, root, env)
    layers.refresh(spark, feed_lines(spark, data_dir), e)
    return read_layer(spark, e, "golden", COVID.golden_table)


def refresh_new_files(spark: SparkSession, data_dir: str, root: str | None = None, env: str = "dev") -> DataFrame:
    """Bring one environment's four tables up to date with files that it hasn't taken in yet.

    Only months that these files touch are rewritten.  Returns the golden rows and whether the run ``touched`` them."""
    e = environment(spark, root, env)
    before = known_loads(spark, e)
    take_in(spark, feed_lines(spark, data_dir), e)
    return mark_touched(spark, e, before)


def refresh_from_csv(spark: SparkSession, folder: str, root: str | None = None,
                     env: str | None = None) -> DataFrame:
    """Rebuild all four tables of one environment from the senders' CSV files,
    which lie at any depth under ``<folder>/<feed>``; returns the golden rows.

    All headers are checked before any table is touched."""
    e = environment(spark, root, env)
    layers.refresh(spark, {spec.name: read_delivered_csv(spark, f"{folder}/{spec.name}", spec) for spec in COVID.feeds}, e)
    return read_layer(spark, e, "golden", COVID.golden_table)


# --- dashboard ------------------------------------------------------------

def summary_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.with_year(golden(spark, data_dir))


def kpi_total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total(golden(spark, data_dir), "final_new_cases", "total_cases")


def kpi_total_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total(golden(spark, data_dir), "final_new_deaths", "total_deaths")


def kpi_avg_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean(golden(spark, data_dir), "case_fatality_rate", "avg_cfr")


def top10_cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cases(golden_once(spark, data_dir), 10)


def deaths_map_2024(spark: SparkSession, data_dir: str, year: str = "2024") -> DataFrame:
    return reports.deaths_snapshot(golden_once(spark, data_dir), year)


def top10_deaths_per_million_2024(spark: SparkSession, data_dir: str, year: str = "2024") -> DataFrame:
    return reports.top_deaths(golden_once(spark, data_dir), year, 10)


def yearly_peak_cumulative_cases(spark: SparkSession, data_dir: str, through: str = "2024") -> DataFrame:
    return reports.yearly_peak(golden(spark, data_dir), through)


def deaths_by_country_2024(spark: SparkSession, data_dir: str, year: str = "2024") -> DataFrame:
    return reports.deaths_by_country(golden_once(spark, data_dir), year)


def unmatched_map_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_entities(golden(spark, data_dir), read_table(spark, data_dir, "map_names"))


def environment_dashboard(spark: SparkSession, env: str, root: str | None = None) -> DataFrame:
    """What the dashboard draws, from one environment's stored golden table alone."""
    return _drawn(spark, environment(spark, root, env))


def _drawn(spark: SparkSession, e: Environment, version: str | None = None) -> DataFrame:
    """Widget values from a stored golden table: one scan of it all, one of the latest months' files."""
    g = find_version(spark, e, "golden", COVID.golden_table, version)
    if g is None:
        raise LookupError(f"table {e.name('golden', COVID.golden_table)} does not exist")
    return reports.widget_values(g.rows(spark), of_months=lambda months: g.rows(spark, months))


def dashboard_history(spark: SparkSession, versions: dict[int, str], env: str, root: str | None = None) -> DataFrame:
    """What the dashboard drew at earlier refreshes, read from the golden versions stored then.

    ``versions`` gives the version's name for each year (see :func:`tidewater.sources.tables.stored_versions`)."""
    e = environment(spark, root, env)
    out = None
    for year, name in versions.items():
        drawn = _drawn(spark, e, name).select(F.lit(year).cast("int").alias("refresh_year"), "*")
        out = drawn if out is None else out.unionByName(drawn)
    return out


def dashboard_datasets(spark: SparkSession, data_dir: str, root: str | None = None, env: str | None = None,
                       year: str = "2024", k: int = 10) -> DataFrame:
    """Refresh the seven dashboard datasets of one environment from its
    golden table (rebuilt from the delivered lines if absent); each lands as
    a golden-layer table ``dashboard_<name>``.  Returns one row per dataset
    with its table name and row count."""
    e = environment(spark, root, env)
    try:
        g = read_layer(spark, e, "golden", COVID.golden_table)
    except LookupError:
        layers.refresh(spark, feed_lines(spark, data_dir), e)
        g = read_layer(spark, e, "golden", COVID.golden_table)
    written = []
    for name, df in reports.dashboard_datasets(g, year, k).items():
        written.append((name, replace_table(df, e, "golden", f"dashboard_{name}")))
    parts = [read_layer(spark, e, "golden", t.split(".")[1]).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("dataset"), F.lit(t).alias("table_name"), "rows") for n, t in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
