"""Layered tables of one environment: bronze, silver and golden.

An environment is a name prefix: layer ``silver`` of environment ``dev`` is
the Spark SQL schema ``dev_silver``.  A table is a series of versions under
``<root>/<env>/<layer>/<table>/v<version>-<time>``.  A version holds Parquet folders
and a list of all folders that make up the table, so a write adds what is new and keeps
the rest where it lies: one month of a monthly table, or one load of a bronze table.

The list is written last.  Readers therefore never see half of a write, a stopped write is
ignored, and every earlier version stays readable.  A table can also carry a ledger of the delivered
files behind it, which takes effect together with their rows.  One job at a time may write to a
table; of two that do, each keeps the other's parts that it doesn't replace itself.

In Spark SQL, each table is a view of its newest version.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import settings

LAYERS = ("bronze", "silver", "golden")
LAYER_COMMENTS = {
    "bronze": "Delivered feed lines as received, with load time and source file",
    "silver": "Place names normalised, feeds rolled up to months and aligned",
    "golden": "Measures chosen by feed precedence, with per-capita and fatality rates",
}
_NAME = re.compile(r"^[a-z][a-z0-9_]{0,62}$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid identifier {name!r}: use lower-case letters, digits and _")
    return name


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, the default root for layer tables."""
    return spark.conf.get("spark.sql.warehouse.dir")


@dataclass(frozen=True)
class Environment:
    """Where one environment's layer tables live."""

    root: str
    env: str = "dev"

    def __post_init__(self):
        _check(self.env)

    def schema(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.env}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.schema(layer)}.{_check(table)}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.env}/{layer}/{_check(table)}"

    def folder(self, *parts: str) -> str:
        """A folder of this environment."""
        return "/".join([self.root.rstrip("/"), self.env, *[_check(p) for p in parts]])


def ensure_layers(spark: SparkSession, env: Environment) -> list[str]:
    """Create the three commented layer schemas; safe to repeat."""
    out = []
    for layer in LAYERS:
        schema = env.schema(layer)
        # apart from the tables' folders: dropping a schema deletes its location
        loc = f"{env.root.rstrip('/')}/{env.env}/schemas/{layer}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT '{LAYER_COMMENTS[layer]}' "
                  f"LOCATION '{loc}'")
        out.append(schema)
    return out


# --- files -------------------------------------------------------------------

def _file_system(spark: SparkSession, folder: str):
    """The Hadoop file system of a folder, and its path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _fs_list(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on the session's file system."""
    fs, path = _file_system(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def _write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small file that appears whole."""
    fs, path = _file_system(spark, f"{file}.part")
    stream = fs.create(path)
    stream.write(bytearray(text.encode()))
    stream.close()
    fs.rename(path, _file_system(spark, file)[1])


def _read_text(spark: SparkSession, file: str) -> str:
    fs, path = _file_system(spark, file)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


#: Folders that this process has made; only these are ever deleted.
_made: set[str] = set()


def _delete_made(spark: SparkSession, under: str) -> None:
    """Delete the folders below ``under`` that this process has made."""
    for folder in sorted(f for f in _made if f.startswith(f"{under}/")):
        fs, path = _file_system(spark, folder)
        fs.delete(path, True)
        _made.discard(folder)


# --- versions ------------------------------------------------------------------

_VERSION = re.compile(r"^v(\d+)-(\d+)(-dropped)?$")
_PARTS = "_parts.json"
_PART = "_part"


@dataclass(frozen=True)
class Version:
    """One state of a table.  Folders are relative to the table's location."""

    base: str
    name: str
    schema: StructType
    parts: Mapping[str, list[str]]  # folders of each part, by key
    ledger: list[str] = field(default_factory=list)  # folders that list the delivered files
    built_from: Mapping[str, list[str]] = field(default_factory=dict)  # the source's parts that this version reflects

    def rows(self, spark: SparkSession, keys: Collection[str] | None = None) -> DataFrame:
        """The table's rows, or only those of some parts."""
        folders = [f"{self.base}/{folder}" for key, found in self.parts.items() if keys is None or key in keys for folder in found]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def files(self, spark: SparkSession) -> DataFrame | None:
        """``source_file, lines, withdrawn``: delivered files that were taken in; None without a ledger."""
        return spark.read.parquet(*[f"{self.base}/{folder}" for folder in self.ledger]) if self.ledger else None


def _names(spark: SparkSession, env: Environment, layer: str, table: str) -> list[re.Match]:
    """All versions of a table, newest first, unfinished ones and drops included."""
    found = [m for n in _fs_list(spark, env.location(layer, table)) if (m := _VERSION.match(n))]
    return sorted(found, key=lambda m: (int(m[1]), int(m[2])), reverse=True)


def stored_versions(spark: SparkSession, env: Environment, layer: str, table: str) -> list[str]:
    """Names of the versions that can be read, oldest first; those before a drop are gone."""
    found = []
    for m in _names(spark, env, layer, table):
        if m[3]:
            break
        if _PARTS in _fs_list(spark, f"{env.location(layer, table)}/{m[0]}"):
            found.append(m[0])
    return found[::-1]


def find_version(spark: SparkSession, env: Environment, layer: str, table: str, name: str | None = None) -> Version | None:
    """A named version, or the newest; None if there is none."""
    base = env.location(layer, table)
    if name is None:
        for m in _names(spark, env, layer, table):
            if m[3]:
                return None
            if _PARTS in _fs_list(spark, f"{base}/{m[0]}"):
                name = m[0]
                break
        else:
            return None
    stored = json.loads(_read_text(spark, f"{base}/{name}/{_PARTS}"))
    return Version(base, name, StructType.fromJson(stored["schema"]), stored["parts"], stored["ledger"], stored["built_from"])


def month_part(month: Column) -> Column:
    """Key of the part that holds a month's rows."""
    return F.coalesce(month, F.lit("none"))


#: Small tables have many parts too: with Spark's usual least size of a task, one task would write them all, one after another.
_SPREAD = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}

#: Ledger folders after which a ledger is written anew as one.
_MOST_LEDGERS = 50


def publish(df: DataFrame, env: Environment, layer: str, table: str, part: Column | str | None = None,
            replaces: Collection[str] | None = None, files: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
            built_from: Mapping[str, list[str]] | None = None, new_ledger: bool = False) -> str:
    """Write ``df`` and make it part of the table; returns the table's name.

    ``part`` gives each row's part as plain text, or names one for all rows; without it they are one new part.  ``replaces``
    names the parts that ``df`` takes the place of (None: all of them); other parts get its rows added.
    ``files`` lists the delivered files behind ``df``, or makes that list from the rows as written; with a
    list made so, a write without any file changes nothing.  It is added to the ledger or, with ``new_ledger``, replaces it."""
    spark = df.sparkSession
    ensure_layers(spark, env)
    base, known = env.location(layer, table), _names(spark, env, layer, table)
    name = f"v{int(known[0][1]) + 1 if known else 1:012d}-{time.time_ns()}"
    _made.add(f"{base}/{name}")
    data = f"{base}/{name}/data"
    if part is None or isinstance(part, str):
        df.write.parquet(data)
        new = {part or name: [f"{name}/data"]}
    else:
        with settings(spark, _SPREAD):
            df.withColumn(_PART, part).hint("rebalance", _PART).write.partitionBy(_PART).parquet(data)
        new = {n.split("=", 1)[1]: [f"{name}/data/{n}"] for n in _fs_list(spark, data) if "=" in n}
    before = find_version(spark, env, layer, table)
    if callable(files):
        files = files(spark.read.schema(df.schema).parquet(*[f"{base}/{f}" for found in new.values() for f in found])) if new else None
        if before is not None and replaces is not None and (files is None or files.isEmpty()):
            return env.name(layer, table)
    parts = {} if before is None or replaces is None else {k: v for k, v in before.parts.items() if k not in replaces}
    parts |= {k: parts.get(k, []) + v for k, v in new.items()}
    if not parts:  # the schema of a table without rows
        df.limit(0).write.parquet(f"{base}/{name}/empty")
        parts = {"empty": [f"{name}/empty"]}
    ledger = [] if before is None or replaces is None or new_ledger else before.ledger
    if files is not None:
        if len(ledger) >= _MOST_LEDGERS:
            files, ledger = files.unionByName(before.files(spark)), []
        files.write.parquet(f"{base}/{name}/files")
        ledger = [*ledger, f"{name}/files"]
    _write_text(spark, f"{base}/{name}/{_PARTS}", json.dumps(
        {"schema": json.loads(df.schema.json()), "parts": parts, "ledger": ledger, "built_from": dict(built_from or {})}))
    _show(spark, env, layer, table)
    return env.name(layer, table)


def _show(spark: SparkSession, env: Environment, layer: str, table: str) -> None:
    """Point the table's view at its newest version."""
    version = find_version(spark, env, layer, table)
    folders = [folder for found in version.parts.values() for folder in found]
    path = f"{version.base}/{folders[0] if len(folders) == 1 else '{' + ','.join(folders) + '}'}"
    columns = ", ".join(f"`{c}`" for c in version.schema.names)
    spark.sql(f"CREATE OR REPLACE VIEW {env.name(layer, table)} AS SELECT {columns} FROM parquet.`{path}`")


def replace_table(df: DataFrame, env: Environment, layer: str, table: str, part: Column | None = None) -> str:
    """Create or wholly replace a layer table; returns its name."""
    return publish(df, env, layer, table, part)


def follow(spark: SparkSession, env: Environment, layer: str, table: str, source: Version,
           build: Callable[[DataFrame], DataFrame], part: Column) -> str:
    """Bring a table up to date with its source, whose rows have the same parts.

    Only parts whose folders changed since the last time are built anew.  A run that stopped between
    the two tables is made up for by the next one."""
    old = find_version(spark, env, layer, table)
    known = old.built_from if old else {}
    stale = {key for key in {*source.parts, *known} if source.parts.get(key) != known.get(key)}
    if old and not stale:
        return env.name(layer, table)
    return publish(build(source.rows(spark, stale)), env, layer, table, part, stale if set(known) - stale else None, built_from=source.parts)


def attach_table(spark: SparkSession, env: Environment, layer: str, table: str) -> bool:
    """Make a table that an earlier session left known to Spark SQL; False if there is none."""
    if find_version(spark, env, layer, table) is None:
        return False
    ensure_layers(spark, env)
    _show(spark, env, layer, table)
    return True


def read_versioned(spark: SparkSession, env: Environment, layer: str, table: str, name: str | None = None) -> DataFrame | None:
    """A table's current rows, or those of a version that :func:`stored_versions` names; None if there are none."""
    version = find_version(spark, env, layer, table, name)
    return None if version is None else version.rows(spark)


def read_layer(spark: SparkSession, env: Environment, layer: str, table: str) -> DataFrame:
    """A table's current rows; LookupError without the table."""
    rows = read_versioned(spark, env, layer, table)
    if rows is None:
        raise LookupError(f"table {env.name(layer, table)} does not exist")
    return rows


# --- drops ---------------------------------------------------------------------

def drop_table(spark: SparkSession, env: Environment, layer: str, table: str) -> None:
    """Drop one table for good; safe to repeat.

    Files that this process wrote are deleted; those of earlier runs are left to the storage's own
    retention, and a marker keeps later sessions from reading them."""
    known = _names(spark, env, layer, table)
    if known and not known[0][3]:
        fs, path = _file_system(spark, f"{env.location(layer, table)}/v{int(known[0][1]) + 1:012d}-{time.time_ns()}-dropped")
        fs.mkdirs(path)
    _delete_made(spark, env.location(layer, table))
    if spark.catalog.databaseExists(env.schema(layer)):
        spark.sql(f"DROP VIEW IF EXISTS {env.name(layer, table)}")


def drop_environment(spark: SparkSession, env: Environment) -> None:
    """Drop every table and schema of one environment for good, golden first, and forget how far its streams had come."""
    for layer in reversed(LAYERS):
        for table in _fs_list(spark, env.folder(layer)):
            drop_table(spark, env, layer, table)
        spark.sql(f"DROP SCHEMA IF EXISTS {env.schema(layer)} CASCADE")
    fs, path = _file_system(spark, f"{env.folder()}/dropped-{time.time_ns()}")
    fs.mkdirs(path)
    _delete_made(spark, env.folder("streams"))


def stream_progress(spark: SparkSession, env: Environment, job: str) -> str:
    """Folder in which a streaming job keeps its progress since the environment was last dropped."""
    since = max((n for n in _fs_list(spark, env.folder()) if n.startswith("dropped-")), default="start")
    folder = f"{env.folder('streams')}/{since}/{_check(job)}"
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        _made.add(folder)
    return folder
