"""Jobs that maintain tables: validation with quarantine, deduplicated
lines, latest-wins current tables and incremental bronze landing.

Each job takes a Spark session, the folder of landed feed tables, the table
root (default: the session's warehouse folder) and the environment name, and
returns the rows of the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.names import normalize_entity
from tidewater.operators import quality
from tidewater.operators.periods import with_keys
from tidewater.plans.incremental import land_new_files, upsert_files
from tidewater.plans.jobs import environment
from tidewater.plans.layers import read_bronze
from tidewater.presets import COVID, HIST_SERIES, WHO_DAILY, FeedSpec
from tidewater.sources.feeds import read_lines, read_typed_csv
from tidewater.sources.tables import Environment, read_layer, read_versioned, replace_table

A = COVID.aliases


def split_by_rules(lines: DataFrame, reason, env: Environment, feed: str) -> dict[str, str]:
    """Write failing lines (with reason) to ``<feed>_quarantine`` and the
    rest, unchanged, to ``<feed>_validated``; returns both table names."""
    checked = quality.classify(lines, reason)
    q = replace_table(checked.where(F.col("reason").isNotNull()), env, "bronze", f"{feed}_quarantine")
    v = replace_table(checked.where(F.col("reason").isNull()).drop("reason"), env, "bronze",
                      f"{feed}_validated")
    return {"quarantine": q, "validated": v}


def reason_counts(spark: SparkSession, env: Environment, feed: str) -> DataFrame:
    """Lines per failed rule in a feed's quarantine table."""
    q = read_layer(spark, env, "bronze", f"{feed}_quarantine")
    return q.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def validate_who_rows(spark: SparkSession, data_dir: str, root: str | None = None,
                      env: str | None = None) -> DataFrame:
    """Quarantine primary-feed lines that break a rule; returns the quarantine."""
    e = environment(spark, root, env)
    split_by_rules(read_lines(spark, data_dir, WHO_DAILY), quality.who_reason(WHO_DAILY), e, WHO_DAILY.name)
    return read_layer(spark, e, "bronze", f"{WHO_DAILY.name}_quarantine")


def validate_hist_rows(spark: SparkSession, data_dir: str, root: str | None = None,
                       env: str | None = None) -> DataFrame:
    """Quarantine secondary-feed lines that break a rule; returns file,
    place, date and reason of each quarantined line."""
    e = environment(spark, root, env)
    split_by_rules(read_lines(spark, data_dir, HIST_SERIES), quality.hist_reason(HIST_SERIES), e,
                   HIST_SERIES.name)
    q = read_layer(spark, e, "bronze", f"{HIST_SERIES.name}_quarantine")
    return q.select("source_file", "location", "date", "reason")


def dedupe_who_lines(spark: SparkSession, data_dir: str, root: str | None = None,
                     env: str | None = None) -> DataFrame:
    """Write one row per distinct primary-feed line with its copy count."""
    e = environment(spark, root, env)
    replace_table(quality.dedupe(read_lines(spark, data_dir, WHO_DAILY)), e, "silver", "who_daily_deduped")
    return read_layer(spark, e, "silver", "who_daily_deduped")


CURRENT_WHO = "who_current_by_day"
CURRENT_HIST = "hist_current"
WHO_COUNTS = ["New_cases", "Cumulative_cases", "New_deaths", "Cumulative_deaths"]


def who_current_rows(lines: DataFrame) -> DataFrame:
    """Primary-feed lines shaped as rows of the current-by-day table."""
    keyed = with_keys(lines, WHO_DAILY, A, "day").where(
        F.col("country_norm").isNotNull() & F.col("day").isNotNull())
    return keyed.select("country_norm", "day", *WHO_COUNTS, "source_file", "received_at")


def hist_current_rows(lines: DataFrame) -> DataFrame:
    """Secondary-feed lines shaped as rows of the current table."""
    cols = [c for c in HIST_SERIES.column_names if c not in ("location", "date")]
    keyed = lines.select(normalize_entity("location", A).alias("country_norm"), "date", *cols,
                         "source_file", "received_at")
    return keyed.where(F.col("country_norm").isNotNull())


def current_who_by_day(spark: SparkSession, data_dir: str, root: str | None = None, env: str | None = None) -> DataFrame:
    """Merge every not-yet-merged primary-feed delivery into the current
    place-day table, the latest arrival winning; returns the current table."""
    e = environment(spark, root, env)
    upsert_files(spark, who_current_rows(read_lines(spark, data_dir, WHO_DAILY)),
                 ["country_norm", "day"], e, "silver", CURRENT_WHO)
    return read_versioned(spark, e, "silver", CURRENT_WHO)


def upsert_hist_current(spark: SparkSession, data_dir: str, root: str | None = None, env: str | None = None) -> DataFrame:
    """Merge every not-yet-merged secondary-feed delivery into the current
    place-date table, recording merged files; returns the current table."""
    e = environment(spark, root, env)
    upsert_files(spark, hist_current_rows(read_lines(spark, data_dir, HIST_SERIES)),
                 ["country_norm", "date"], e, "silver", CURRENT_HIST)
    return read_versioned(spark, e, "silver", CURRENT_HIST)


def _incremental(spark: SparkSession, data_dir: str, spec: FeedSpec, root, env) -> DataFrame:
    e = environment(spark, root, env)
    land_new_files(spark, read_lines(spark, data_dir, spec), spec, e)
    return read_bronze(spark, e, spec)


def incremental_ingest_who(spark: SparkSession, data_dir: str, root: str | None = None,
                           env: str | None = None) -> DataFrame:
    """Land primary-feed files not yet in bronze; returns the bronze rows."""
    return _incremental(spark, data_dir, WHO_DAILY, root, env)


def incremental_ingest_hist(spark: SparkSession, data_dir: str, root: str | None = None,
                            env: str | None = None) -> DataFrame:
    """Land secondary-feed files not yet in bronze; returns the bronze rows."""
    return _incremental(spark, data_dir, HIST_SERIES, root, env)


def rejected_csv_values(spark: SparkSession, folder: str, root: str | None = None, env: str | None = None) -> DataFrame:
    """Land primary-feed CSV files with typed columns in bronze ``who_daily_typed``; returns how often each
    value that didn't fit its column's type occurs in each file."""
    e = environment(spark, root, env)
    replace_table(read_typed_csv(spark, folder, WHO_DAILY), e, "bronze", f"{WHO_DAILY.name}_typed")
    rows = read_layer(spark, e, "bronze", f"{WHO_DAILY.name}_typed").select("source_file", F.explode("rejected").alias("column_name", "raw_value"))
    return rows.groupBy("source_file", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("lines"))
