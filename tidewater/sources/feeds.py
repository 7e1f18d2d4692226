"""Read delivered feed lines.

A *delivered line* is one feed row plus its lineage: ``source_file`` (the
file it came from) and ``received_at`` (when that file arrived).  Lines come
either from a folder of landed tables (``<folder>/<feed>.parquet``) or
straight from header CSV files, bound to the feed's columns by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.presets import FeedSpec
from tidewater.session import checkpoint_dir, listing, settings

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"


def bronze_frame(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Delivered lines as bronze rows: feed columns unchanged, then the load
    time (one value per run) and the source file."""
    return lines.select(*[F.col(c) for c in spec.column_names],
                        F.current_timestamp().alias(INGESTED_AT),
                        F.col(spec.lineage[0]).alias(SOURCE_FILE))


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A landed Parquet table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(table_path(folder, table))


def read_lines(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """Delivered lines of one feed from a folder of landed tables.

    Columns bind by name and are cast to the feed's documented types, so a
    table written with columns in another order reads the same.
    """
    df = read_table(spark, folder, spec.name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.lines_schema])


#: Files whose headers may be broadcast: some 40 MB in an executor.
_BROADCAST_FILES = 100_000


def _headers(spark: SparkSession, paths: list[str], spec: FeedSpec) -> DataFrame:
    """``source_file, _header``: the column names of every CSV file, in its order.

    Raises ValueError for a file that doesn't name each of the feed's columns once."""
    found = spark.read.option("recursiveFileLookup", "true")
    files = found.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("source_file"))
    lines = (found.text(paths).where(F.col("_metadata.file_block_start") == 0)
             .select("value", F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("_at")))
    first = lines.groupBy("source_file").agg(F.min_by("value", "_at").alias("_line"))
    names = F.split(F.regexp_replace("_line", "^\ufeff|[\"\r]", ""), ",", -1)
    checkpoint_dir(spark)
    headers = files.join(first, "source_file", "left").select("source_file", names.alias("_header")).checkpoint(eager=True)
    expected = F.array(*[F.lit(c) for c in sorted(spec.column_names)])
    wrong = headers.where(~F.coalesce(F.array_sort("_header") == expected, F.lit(False))).agg(F.min("source_file")).first()[0]
    if wrong:
        raise ValueError(f"{wrong}: the header must name each column of {spec.name} once: {', '.join(spec.column_names)}")
    return headers


def _csv_cells(spark: SparkSession, paths: str | Sequence[str], spec: FeedSpec) -> tuple[DataFrame, dict[str, Column]]:
    """Lines of CSV files with their lineage, and the text of each column by the header of the line's own file."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    with settings(spark, listing(spark)):
        return _listed_cells(spark, paths, spec)


def _listed_cells(spark: SparkSession, paths: list[str], spec: FeedSpec) -> tuple[DataFrame, dict[str, Column]]:
    headers = _headers(spark, paths, spec)
    if headers.count() <= _BROADCAST_FILES:
        headers = F.broadcast(headers)
    text = StructType([StructField(f"_c{i}", StringType()) for i in range(len(spec.columns))])
    body = (spark.read.schema(text)
            .options(header=True, multiLine=True, escape='"', recursiveFileLookup=True)
            .csv(paths)
            .select(F.array(*text.fieldNames()).alias("_cells"), F.col("_metadata.file_path").alias("source_file"),
                    F.col("_metadata.file_modification_time").alias("received_at")))
    return body.join(headers, "source_file"), {
        f.name: F.get("_cells", (F.array_position("_header", f.name) - 1).cast("int")) for f in spec.schema}


def read_delivered_csv(spark: SparkSession, paths: str | Sequence[str], spec: FeedSpec) -> DataFrame:
    """Delivered lines from CSV files with headers, columns bound by header name.

    ``paths`` are files or folders, searched at any depth.  Each file's first line must
    name the feed's columns, in any order; otherwise ValueError names the file.  Later
    lines are all data.  ``source_file`` is the file's URI and ``received_at`` its
    modification time.  An empty field is NULL and a quoted empty one is empty text;
    values that don't parse as the column's type become NULL; padding, doubled quotes,
    commas and line breaks inside quotes are kept.
    """
    lines, cell = _csv_cells(spark, paths, spec)
    return lines.select(*[cell[f.name].try_cast(f.dataType).alias(f.name) for f in spec.schema], "source_file", "received_at")


#: How values of a type must be written to be taken; other types take any text that Spark can cast.
_WRITTEN = {"date": r"^\d{4}-\d{2}-\d{2}$", "bigint": r"^-?\d+$"}


def read_typed_csv(spark: SparkSession, paths: str | Sequence[str], spec: FeedSpec) -> DataFrame:
    """Like :func:`read_delivered_csv`, with observation days as dates and nothing lost.

    A value that isn't written as its type demands is NULL in its column and kept as text in ``rejected``, a map
    from column name to text.  Empty values are NULL and not rejected."""
    lines, cell = _csv_cells(spark, paths, spec)
    typed, rejected = [], []
    for name, kind in spec.columns:
        kind, text = "date" if name == spec.date else kind, F.col(f"_text_{name}")
        lines = lines.withColumn(f"_text_{name}", cell[name])
        value = text if kind == "string" else F.when(text.rlike(_WRITTEN.get(kind, "")), text).try_cast(kind)
        typed.append(value.alias(name))
        rejected.append(F.when(value.isNull() & (text != ""), F.struct(F.lit(name).alias("key"), text.alias("value"))))
    kept = F.filter(F.array(*rejected), lambda entry: entry.isNotNull())
    return lines.select(*typed, "source_file", "received_at", F.map_from_entries(kept).alias("rejected"))
