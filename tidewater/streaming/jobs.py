"""Streaming versions of the landing, rollup, upsert, validation, alert and
layer-refresh jobs.

Deliveries arrive as Parquet files in a landing folder (any nesting), each
holding a feed's lines with ``source_file`` and ``received_at``; all lines of a delivered file arrive
together.  Every job reads the folder with Structured Streaming, notes its progress next to
the tables it maintains, and has the same effect when a batch is replayed after a stop:

* landing and layer jobs take each batch in as a batch load does, so both kinds of load fill the same tables, and
  files that are there already, or were withdrawn, are passed over;
* jobs per place and day merge each batch into the stored rows of the months that it touches.  Their tables are
  all that they keep, and note the last batch added, so a replayed one doesn't count twice;
* the monthly rollup aggregates in Spark's state store (keyed by place and month, so state grows with the calendar,
  never with the line count; no watermark, because late lines must still count) and puts each batch's
  changed rows in place of the old ones, rewriting only their months.  The state lies on disk, in RocksDB.

Batches are measured in bytes: thousands of small deliveries that wait together are taken in at once, as every
batch has costs of its own.

``run`` drives a query with ``availableNow`` (process what has arrived, then
stop); pass another trigger to keep it running.
"""

from __future__ import annotations

import datetime as dt
import re
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality
from tidewater.functions.dates import month_key
from tidewater.operators.periods import ENTITY, MONTH, measure_agg, with_keys
from tidewater.operators.timeseries import trailing_mean
from tidewater.operators.upsert import latest_per_key, merge_latest
from tidewater.plans.incremental import land_new_files, months_of, take_in
from tidewater.presets import COVID, WHO_DAILY, FeedSpec, Preset
from tidewater.session import listing, settings
from tidewater.sources.tables import Environment, Version, find_version, month_part, publish, read_versioned, stream_progress

#: Size of the waiting files that a batch takes in, unless their number is given.
BYTES_PER_TRIGGER = 1 << 30

_STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
_starting = threading.Lock()


#: Columns that Spark gives a file as a whole.
_WHOLE_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def arrivals(spark: SparkSession, folder: str, spec: FeedSpec, files_per_trigger: int | None = None, whole_files: bool = False) -> DataFrame:
    """A stream of a feed's delivered lines from a landing folder.

    With ``whole_files`` it has one row for each landed file instead, and opens none unless its content is asked for."""
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    with settings(spark, listing(spark)):
        return (spark.readStream.schema(_WHOLE_FILE if whole_files else spec.lines_schema)
                .option("recursiveFileLookup", "true")
                .option(*limit)
                .format("binaryFile" if whole_files else "parquet").load(folder))


def read_files(spark: SparkSession, files: Sequence[str], spec: FeedSpec) -> DataFrame:
    """A feed's delivered lines from landed files, named by their URIs."""
    if not files:
        return spark.createDataFrame([], spec.lines_schema)
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).toString() for file in files]
    with settings(spark, listing(spark)):
        return spark.read.schema(spec.lines_schema).parquet(*[re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths])


def run(spark: SparkSession, writer, trigger: dict | None = None):
    """Start a configured stream writer and wait while it processes input."""
    with settings(spark, listing(spark)):  # the source looks for files with the session's settings of that time
        with _starting, settings(spark, _STATE_STORE):  # the query keeps those that it started with
            q = writer.trigger(**(trigger or {"availableNow": True})).start()
        q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def merge_changed(env: Environment, layer: str, table: str, changed: DataFrame, keys: Sequence[str], month: Column) -> None:
    """Put ``changed`` rows in place of those with the same keys (NULL equal to NULL); only their months are rewritten."""
    spark, part = changed.sparkSession, month_part(month)
    old = find_version(spark, env, layer, table)
    if old is None:
        publish(changed, env, layer, table, part)
        return
    touched = months_of(changed, part)
    same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    kept = old.rows(spark, touched).alias("old").join(changed.alias("new"), same, "left_anti")
    publish(kept.select(*changed.columns).unionByName(changed), env, layer, table, part, touched)


def _merge_batches(env: Environment, layer: str, table: str, keys: Sequence[str], month: Column):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        merge_changed(env, layer, table, rows, keys, month)
        rows.unpersist()
    return handle


# --- landing ----------------------------------------------------------------

def stream_ingest(spark: SparkSession, folder: str, spec: FeedSpec, env: Environment,
                  trigger: dict | None = None) -> str:
    """Append the lines of every arriving file to bronze, exactly once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        land_new_files(spark, batch, spec, env)

    run(spark, arrivals(spark, folder, spec).writeStream
        .option("checkpointLocation", stream_progress(spark, env, f"ingest_{spec.name}")).foreachBatch(handle), trigger)
    return env.name("bronze", spec.bronze_table)


# --- monthly rollup ---------------------------------------------------------

def stream_rollup(spark: SparkSession, folder: str, spec: FeedSpec, env: Environment,
                  aliases=COVID.aliases, table: str = "who_monthly_rollup", trigger: dict | None = None) -> str:
    """Keep a place-month rollup current; late lines update their month."""
    keyed = with_keys(arrivals(spark, folder, spec), spec, aliases, "month")
    agg = keyed.groupBy(ENTITY, MONTH).agg(*[measure_agg(m) for m in spec.measures])
    run(spark, agg.writeStream.outputMode("update")
        .option("checkpointLocation", stream_progress(spark, env, f"rollup_{spec.name}"))
        .foreachBatch(_merge_batches(env, "silver", table, [ENTITY, MONTH], F.col(MONTH))), trigger)
    return env.name("silver", table)


# --- current row per place-day -----------------------------------------------

WHO_COUNTS = ["New_cases", "Cumulative_cases", "New_deaths", "Cumulative_deaths"]


def _place_days(batch: DataFrame, aliases) -> DataFrame:
    """Primary-feed lines with a valid place and day."""
    # only a missing name has no key, and asking for the name doesn't work out the key once more
    return with_keys(batch.where(F.col(WHO_DAILY.entity).isNotNull()), WHO_DAILY, aliases, "day").where(F.col("day").isNotNull())


def stream_current(spark: SparkSession, folder: str, env: Environment, aliases=COVID.aliases,
                   table: str = "who_current_by_day", trigger: dict | None = None) -> str:
    """Keep one current primary-feed row per place-day, latest arrival winning."""
    keys, part = [ENTITY, "day"], month_part(month_key("day"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_key(_place_days(batch, aliases).select(*keys, *WHO_COUNTS, "source_file", "received_at"), keys)
        old = find_version(spark, env, "silver", table)
        if old is None:
            publish(rows, env, "silver", table, part)
            return
        rows = rows.persist()
        touched = months_of(rows, part)
        publish(merge_latest(old.rows(spark, touched), rows, keys), env, "silver", table, part, touched)
        rows.unpersist()

    run(spark, arrivals(spark, folder, WHO_DAILY).writeStream
        .option("checkpointLocation", stream_progress(spark, env, "latest_who_by_day")).foreachBatch(handle), trigger)
    return env.name("silver", table)


# --- validation -------------------------------------------------------------

def stream_quarantine(spark: SparkSession, folder: str, env: Environment, trigger: dict | None = None) -> dict:
    """Route arriving primary-feed lines to quarantine (with reason) or the
    validated table.  Each batch is a part of its own, so a
    replayed batch replaces itself instead of doubling."""
    checked = quality.classify(arrivals(spark, folder, WHO_DAILY), quality.who_reason(WHO_DAILY))
    names = {"quarantine": "who_daily_quarantine_stream", "validated": "who_daily_validated_stream"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = f"batch-{batch_id}"
        for name, rows in (("quarantine", batch.where("reason IS NOT NULL")), ("validated", batch.where("reason IS NULL").drop("reason"))):
            publish(rows, env, "bronze", names[name], key, [key])

    run(spark, checked.writeStream.option("checkpointLocation", stream_progress(spark, env, "quarantine_who"))
        .foreachBatch(handle), trigger)
    return {name: env.name("bronze", table) for name, table in names.items()}


# --- surge alerts -----------------------------------------------------------

def surge_alerts(day_totals: DataFrame, floor: int = 100, factor: float = 3.0, min_days: int = 3) -> DataFrame:
    """Place-days at or above ``floor`` new cases and above ``factor`` times
    the mean of the previous seven days (at least ``min_days`` of them)."""
    n, mean = trailing_mean(day_totals, "daily_new_cases", 7, exclude_today=True)
    d = day_totals.select(ENTITY, "day", "daily_new_cases", n.alias("_n"), mean.alias("baseline"))
    return (d.where((F.col("_n") >= min_days) & (F.col("daily_new_cases") >= floor)
                    & (F.col("daily_new_cases") > F.lit(factor) * F.col("baseline")))
            .select(ENTITY, "day", "daily_new_cases", "baseline"))


def _add_batch(env: Environment, rows: DataFrame, batch_id: int) -> tuple[Version, set[str]]:
    """Add a batch's daily cases to the stored ones, once however often it is replayed; returns these and the months touched."""
    spark, part, place = rows.sparkSession, month_part(month_key("day")), (env, "silver", "who_daily_region_totals")
    stored, taken = find_version(spark, *place), {"batch": [str(batch_id)]}
    if stored is None:
        publish(rows, *place, part, built_from=taken)
        stored = find_version(spark, *place)
        return stored, set(stored.parts) - {"empty"}
    rows = rows.persist()
    touched = months_of(rows, part)
    if touched and int(stored.built_from["batch"][0]) < batch_id:
        both = stored.rows(spark, touched).unionByName(rows).groupBy(ENTITY, "day", "region").agg(F.sum("new_cases").alias("new_cases"))
        publish(both, *place, part, touched, built_from=taken)
        stored = find_version(spark, *place)
    rows.unpersist()
    return stored, touched


def stream_surges(spark: SparkSession, folder: str, env: Environment, aliases=COVID.aliases,
                  trigger: dict | None = None) -> str:
    """Keep daily totals current and recompute the alerts of the months a
    batch touched; late lines can raise or withdraw alerts.

    ``who_surges_by_region`` counts them for each reporting region and day; a place that
    reported under several regions counts whole in each."""
    part = month_part(month_key("day"))

    def months_at(months: set[str], days: int) -> set[str]:
        """Months that lie so many days from the first of some months."""
        return {(dt.date.fromisoformat(f"{m}-01") + dt.timedelta(days)).isoformat()[:7] for m in months}

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored, touched = _add_batch(env, batch.groupBy(ENTITY, "day", "region").agg(F.sum("New_cases").alias("new_cases")), batch_id)
        # a day's total counts in the baselines of the week after it
        touched = (touched | months_at(touched, 31)) & set(stored.parts)
        if not touched:
            return
        totals = stored.rows(spark, touched | months_at(touched, -1)).groupBy(ENTITY, "day").agg(F.sum("new_cases").alias("daily_new_cases"))
        publish(surge_alerts(totals).where(part.isin(sorted(touched))), env, "golden", "who_surge_alerts", part, touched)
        alerts = find_version(spark, env, "golden", "who_surge_alerts").rows(spark, touched).select(ENTITY, "day", "daily_new_cases")
        regions = (stored.rows(spark, touched).select(ENTITY, "day", "region").join(alerts, [ENTITY, "day"])
                   .groupBy(ENTITY, "day", "daily_new_cases").agg(F.collect_set("region").alias("regions"))
                   .select("day", "daily_new_cases", F.explode_outer("regions").alias("region")))
        publish(regions.groupBy("region", "day").agg(F.count(F.lit(1)).alias("alerting_places"), F.sum("daily_new_cases").alias("new_cases")),
                env, "golden", "who_surges_by_region", part, touched)

    # chosen before the batches are made, which hold whatever columns they are given
    lines = _place_days(arrivals(spark, folder, WHO_DAILY), aliases).select(ENTITY, "day", F.col("WHO_region").alias("region"), "New_cases")
    run(spark, lines.writeStream
        .option("checkpointLocation", stream_progress(spark, env, "surges_by_region_day")).foreachBatch(handle), trigger)
    return env.name("golden", "who_surge_alerts")


# --- silver and golden ------------------------------------------------------

def stream_layers(spark: SparkSession, folders: dict, env: Environment, preset: Preset = COVID,
                  trigger: dict | None = None, files_per_trigger: int | None = None) -> dict:
    """Land both feeds' deliveries as they arrive and keep silver and golden current.

    One query reads all feeds, so their batches never write to the same month at once.  An environment that
    batch loads have filled can be continued this way."""
    feeds = None
    for spec in preset.feeds:
        files = arrivals(spark, folders[spec.name], spec, files_per_trigger, whole_files=True)
        files = files.select(F.lit(spec.name).alias("feed"), F.col("_metadata.file_path").alias("file"))
        feeds = files if feeds is None else feeds.unionByName(files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # a batch of lines would be read whole for each feed; a list of its files lets each feed read its own
        files = dict(batch.groupBy("feed").agg(F.collect_set("file")).collect())
        take_in(spark, {spec.name: read_files(spark, files.get(spec.name, []), spec) for spec in preset.feeds}, env, preset)

    run(spark, feeds.writeStream.option("checkpointLocation", stream_progress(spark, env, "layers")).foreachBatch(handle), trigger)
    return {"silver": env.name("silver", preset.silver_table), "golden": env.name("golden", preset.golden_table)}


def current_rows(spark: SparkSession, env: Environment, layer: str, table: str) -> DataFrame | None:
    """A streaming job's current table; None before its first batch."""
    return read_versioned(spark, env, layer, table)
