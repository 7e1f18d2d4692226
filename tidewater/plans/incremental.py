"""Loads and merges that take in only what is new, and survive being stopped.

*Landing*: each load of a bronze table lies in a folder of its own and brings a list of its delivered
files.  Both take effect together, so a file lands whole or not at all, and the next load sees which files are
there without reading a line.  Withdrawn files stay on the list and are never landed again.

*Layers*: the lines of each load are rolled up once, per place and month, and kept in a table of partial
results.  Silver merges the partial results of the months that a load touched, and golden follows those months; the
stored data of all other months stays as it is.

*Current tables*: a merge reads and rewrites only the months that new files touch.  It lists the files merged, and
replaying some of them changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import month_key
from tidewater.operators.reconcile import merge_partials, partial_rows, summarize
from tidewater.operators.upsert import merge_latest
from tidewater.presets import COVID, FeedSpec, Preset
from tidewater.session import at_once, checkpoint_dir
from tidewater.sources.feeds import SOURCE_FILE, bronze_frame
from tidewater.sources.tables import Environment, Version, ensure_layers, find_version, follow, month_part, publish, read_layer

#: Name of the load that a bronze line lies in, from the path of its file.
_LOAD = r"/(v\d+-\d+)/data/"
_LOAD_COLUMN = "_load"
#: Loads of one month after which its partial results are written anew as one.
_MOST_LOADS = 32
#: Withdrawn files whose names may be broadcast: some 2 MB in an executor.
_BROADCAST_FILES = 10_000


def _without(rows: DataFrame, files: DataFrame | None, column: str) -> DataFrame:
    """Rows that don't come from one of the files."""
    if files is None:
        return rows
    return rows.join(files.select(F.col("source_file").alias("_file")), F.col(column).eqNullSafe(F.col("_file")), "left_anti")


def file_list(rows: DataFrame, column: str = SOURCE_FILE) -> DataFrame:
    """Ledger entries of the files behind some rows."""
    return rows.groupBy(F.col(column).alias("source_file")).agg(F.count(F.lit(1)).alias("lines")).withColumn("withdrawn", F.lit(False))


# --- bronze ----------------------------------------------------------------------

def landed_files(spark: SparkSession, env: Environment, spec: FeedSpec) -> DataFrame | None:
    """``source_file, lines, withdrawn`` of every delivered file that a feed's bronze table has taken in."""
    version = find_version(spark, env, "bronze", spec.bronze_table)
    return None if version is None else version.files(spark)


def land_new_files(spark: SparkSession, lines: DataFrame, spec: FeedSpec, env: Environment) -> str:
    """Append the lines of every file that bronze hasn't taken in, all of them at once."""
    new = _without(lines, landed_files(spark, env, spec), "source_file")
    return publish(bronze_frame(new, spec), env, "bronze", spec.bronze_table, replaces=(), files=file_list)


def remove_files(spark: SparkSession, files: DataFrame, spec: FeedSpec, env: Environment) -> str:
    """Take files (``source_file``) out of bronze for good; only loads that hold some of them are rewritten."""
    version = find_version(spark, env, "bronze", spec.bronze_table)
    checkpoint_dir(spark)
    ledger = version.files(spark).join(F.broadcast(files.select("source_file", F.lit(True).alias("_gone")).distinct()), "source_file", "left")
    ledger = ledger.select("source_file", "lines", (F.col("withdrawn") | F.coalesce("_gone", F.lit(False))).alias("withdrawn")).checkpoint()
    gone = ledger.where("withdrawn").select("source_file")
    if gone.count() <= _BROADCAST_FILES:  # Spark doesn't know how few they are, and would shuffle all lines
        gone = F.broadcast(gone)
    held = version.rows(spark).select(F.regexp_extract("_metadata.file_path", _LOAD, 1).alias("load"), SOURCE_FILE)
    loads = {r["load"] for r in held.join(gone, F.col(SOURCE_FILE).eqNullSafe(F.col("source_file")), "left_semi").select("load").distinct().collect()}
    if not loads:
        return env.name("bronze", spec.bronze_table)
    return publish(_without(version.rows(spark, loads), gone, SOURCE_FILE), env, "bronze", spec.bronze_table, replaces=loads, files=ledger, new_ledger=True)


# --- silver and golden --------------------------------------------------------------

def _update_partials(spark: SparkSession, env: Environment, preset: Preset) -> Version:
    """Roll up the loads that the table of partial results lacks, and remove those that bronze no longer has."""
    name, keys = f"{preset.silver_table}_partials", preset.keys
    bronze = {spec: find_version(spark, env, "bronze", spec.bronze_table) for spec in preset.feeds}
    loads = {f"{spec.name}/{load}": folders for spec, version in bronze.items() if version for load, folders in version.parts.items()}
    old = find_version(spark, env, "silver", name)
    known = old.built_from if old else {}
    gone = [load for load in known if load not in loads]
    if old and not gone and len(known) == len(loads):
        return old
    new = []
    for spec, version in bronze.items():
        added = [] if version is None else [load for load in version.parts if f"{spec.name}/{load}" not in known]
        lines = version.rows(spark, added) if version else spark.createDataFrame([], spec.lines_schema).withColumnRenamed("source_file", SOURCE_FILE)
        one = F.lit("".join(added)) if len(added) < 2 else F.regexp_extract("_metadata.file_path", _LOAD, 1)
        load = F.concat(F.lit(f"{spec.name}/"), one)
        new.append(partial_rows(lines.withColumn(_LOAD_COLUMN, load), spec, preset.aliases, keys, _LOAD_COLUMN))
    rows = new[0]
    for frame in new[1:]:
        rows = rows.unionByName(frame, allowMissingColumns=True)
    rewritten = None
    if len(gone) < len(known):  # otherwise every load is new
        rewritten = {key for key, folders in old.parts.items() if len(folders) >= _MOST_LOADS}
        if gone:
            held = old.rows(spark).where(F.col(_LOAD_COLUMN).isin(gone)).select(month_part(F.col(keys[1])).alias("month")).distinct()
            rewritten |= {r["month"] for r in held.collect()}
        rows = rows.unionByName(old.rows(spark, rewritten).where(~F.col(_LOAD_COLUMN).isin(gone)))
    publish(rows, env, "silver", name, month_part(F.col(keys[1])), rewritten, built_from=loads)
    return find_version(spark, env, "silver", name)


def update_silver(spark: SparkSession, env: Environment, preset: Preset = COVID) -> str:
    """Bring silver up to date with bronze, month by month; returns its name."""
    partials = _update_partials(spark, env, preset)
    return follow(spark, env, "silver", preset.silver_table, partials, lambda rows: merge_partials(rows, preset), month_part(F.col(preset.keys[1])))


def update_golden(spark: SparkSession, env: Environment, preset: Preset = COVID) -> str:
    """Bring golden up to date with silver, month by month; returns its name."""
    silver = find_version(spark, env, "silver", preset.silver_table)
    if silver is None:
        raise LookupError(f"table {env.name('silver', preset.silver_table)} does not exist")
    return follow(spark, env, "golden", preset.golden_table, silver, lambda rows: summarize(rows, preset), month_part(F.col(preset.keys[1])))


def take_in(spark: SparkSession, lines: dict[str, DataFrame], env: Environment, preset: Preset = COVID) -> None:
    """Land the new files among each feed's lines, then update the months that they touch in silver and golden."""
    ensure_layers(spark, env)
    at_once(spark, [lambda spec=spec: land_new_files(spark, lines[spec.name], spec, env) for spec in preset.feeds if spec.name in lines])
    update_silver(spark, env, preset)
    update_golden(spark, env, preset)


def known_loads(spark: SparkSession, env: Environment, preset: Preset = COVID) -> set[str]:
    """Names of the loads that silver and golden reflect."""
    partials = find_version(spark, env, "silver", f"{preset.silver_table}_partials")
    return set(partials.built_from) if partials else set()


def mark_touched(spark: SparkSession, env: Environment, before: set[str], preset: Preset = COVID) -> DataFrame:
    """Golden rows with ``touched``: whether a line behind them came in a load that isn't among ``before``."""
    partials = find_version(spark, env, "silver", f"{preset.silver_table}_partials")
    place, month = (F.col(k) for k in preset.keys)
    new = partials.rows(spark).where(F.col(_LOAD_COLUMN).isin(sorted(set(partials.built_from) - before)))
    # a row without a place or month belongs to one feed, which its provenance names
    new = new.select(place.alias("_place"), month.alias("_month"), F.when(place.isNull() | month.isNull(), F.col("_feed")).alias("_only")).distinct()
    same = [place.eqNullSafe(F.col("_place")), month.eqNullSafe(F.col("_month")), F.coalesce("_only", preset.provenance) == F.col(preset.provenance)]
    golden = read_layer(spark, env, "golden", preset.golden_table)
    return golden.join(new.withColumn("touched", F.lit(True)), same, "left").select(*golden.columns, F.coalesce("touched", F.lit(False)).alias("touched"))


# --- current tables ------------------------------------------------------------------

def months_of(rows: DataFrame, part: Column) -> set[str]:
    """Parts that some rows belong to: one value for each calendar month at most."""
    return {r["month"] for r in rows.select(part.alias("month")).distinct().collect()}


def merge_files(spark: SparkSession, rows: DataFrame, env: Environment, layer: str, table: str, day: str,
                merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> str:
    """Merge the rows of every file that a table hasn't taken in yet, month by month.

    ``merge`` gets the table's rows in the months concerned (None at first) and the new ones, which carry their
    ``source_file``, and returns what these months hold from now on."""
    old, part = find_version(spark, env, layer, table), month_part(month_key(day))
    if old is None:
        return publish(merge(None, rows), env, layer, table, part, files=file_list(rows, "source_file"))
    pending = _without(rows, old.files(spark), "source_file").select(*rows.columns)
    touched = months_of(pending, part)
    if not touched:
        return env.name(layer, table)
    return publish(merge(old.rows(spark, touched), pending), env, layer, table, part, touched, file_list(pending, "source_file"))


def upsert_files(spark: SparkSession, rows: DataFrame, keys: Sequence[str], env: Environment, layer: str, table: str) -> str:
    """Merge new files into a current table with one row per key, the latest arrival winning.

    ``rows`` carries the table's columns, with a day as last key, plus ``source_file`` and ``received_at``."""
    return merge_files(spark, rows, env, layer, table, keys[-1], lambda old, new: merge_latest(old, new, keys))
