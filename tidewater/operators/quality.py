"""Line-level quality checks: validation rules, repeats, conflicting
reports, delivery manifests, header orders and arrival lags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_key, strict_date
from tidewater.operators.periods import with_keys
from tidewater.presets import FeedSpec


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def who_reason(spec: FeedSpec) -> Column:
    """First broken rule of a primary-feed line, or NULL when it passes."""
    day = strict_date(spec.date)
    return (F.when(day.isNull(), "bad_date")
            .when(_blank(spec.entity), "no_place")
            .when(day > F.to_date("received_at"), "future_date")
            .when((F.col("Cumulative_cases") < 0) | (F.col("Cumulative_deaths") < 0), "negative_cumulative"))


def hist_reason(spec: FeedSpec) -> Column:
    """First broken rule of a secondary-feed line, or NULL when it passes."""
    return (F.when(_blank(spec.entity), "no_place")
            .when(F.col(spec.date) > F.to_date("received_at"), "future_date")
            .when((F.col("total_cases") < 0) | (F.col("total_deaths") < 0), "negative_total")
            .when(F.col("population") == 0, "zero_population")
            .when((F.col("positive_rate") < 0) | (F.col("positive_rate") > 1)
                  | (F.col("stringency_index") < 0) | (F.col("stringency_index") > 100), "out_of_range"))


def classify(lines: DataFrame, reason: Column) -> DataFrame:
    """Every line with ``reason`` (NULL for lines that pass)."""
    return lines.withColumn("reason", reason)


def repeat_report(feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Per feed and file: lines, distinct lines and repeats (files with repeats only).

    Lines collapse to distinct lines first; copies of a hot line combine on
    the map side before the shuffle."""
    out = None
    for spec, df in feeds:
        cols = df.columns
        distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        per_file = (distinct.groupBy("source_file")
                    .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
                    .select(F.lit(spec.name).alias("feed"), "source_file", "lines", "distinct_lines",
                            (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"))
                    .where(F.col("repeated_lines") > 0))
        out = per_file if out is None else out.unionByName(per_file)
    return out


def dedupe(lines: DataFrame) -> DataFrame:
    """One row per distinct line (NULL equal to NULL) with its copy count.

    Lines are dealt first: few are copies, so there is little to collapse before the shuffle, and a task that
    reads many lines would hold nearly all of them."""
    return lines.repartition(*lines.columns).groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_days(lines: DataFrame, spec: FeedSpec, aliases: Mapping[str, str],
                     counts: Sequence[str]) -> DataFrame:
    """Place-days reported with two or more distinct count tuples.

    Lines are dealt once, by place and day; everything else happens within a place-day."""
    place_day = ["country_norm", "day"]
    keyed = (with_keys(lines, spec, aliases, "day")
             .where(F.col("country_norm").isNotNull() & F.col("day").isNotNull()))
    version = F.struct(*[F.col(c) for c in counts])
    per_file = (keyed.select(*place_day, version.alias("_v"), "source_file").repartition(*place_day)
                .groupBy(*place_day, "_v", "source_file").agg(F.count(F.lit(1)).alias("_n")))

    def first(column: str, among: str) -> Column:
        """1 in one row for each value of a column, else 0."""
        return (F.row_number().over(Window.partitionBy(*place_day, column).orderBy(among)) == 1).cast("bigint")

    return (per_file.select(*place_day, "_n", first("_v", "source_file").alias("_version"), first("source_file", "_v").alias("_file"))
            .groupBy(*place_day)
            .agg(F.sum("_version").alias("versions"), F.sum("_n").alias("lines"), F.sum("_file").alias("files"))
            .where(F.col("versions") >= 2))


def manifest_status(announced: DataFrame, landed: DataFrame) -> DataFrame:
    """Announced deliveries against landed line counts, one row per file.

    ``announced``: file_id, feed, source_file, declared_rows (identical
    repeated announcements allowed); ``landed``: feed, source_file,
    landed_rows."""
    ann = (announced.dropDuplicates(["file_id"])
           .groupBy("feed", "source_file")
           .agg(F.max("declared_rows").alias("declared_rows"), F.lit(True).alias("_announced")))
    both = ann.join(landed, ["feed", "source_file"], "full")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    status = (F.when(F.col("_announced").isNull(), "not_announced")
              .when(landed_rows == 0, "not_landed")
              .when(F.col("declared_rows").isNull(), "declared_missing")
              .when(F.col("declared_rows") != landed_rows, "count_mismatch")
              .otherwise("ok"))
    return both.select("feed", "source_file", "declared_rows", landed_rows.alias("landed_rows"),
                       status.alias("status"))


def landed_counts(feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    out = None
    for spec, df in feeds:
        part = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows")) \
            .select(F.lit(spec.name).alias("feed"), "source_file", "landed_rows")
        out = part if out is None else out.unionByName(part)
    return out


def header_mismatches(announced: DataFrame, orders: Mapping[str, Sequence[str]]) -> DataFrame:
    """Announced headers that differ from the feed's documented order."""
    doc = None
    for feed, cols in orders.items():
        arr = F.array(*[F.lit(c) for c in cols])
        doc = F.when(F.col("feed") == feed, arr) if doc is None else doc.when(F.col("feed") == feed, arr)
    names = F.split(F.col("header_line"), ",", -1)
    rows = (announced.select("feed", "source_file", "header_line").distinct()
            .select("*", names.alias("_names"), doc.alias("_doc")))
    same = ((F.size(F.array_distinct("_names")) == F.size("_names"))
            & (F.array_sort("_names") == F.array_sort("_doc")))
    return (rows.where(F.col("_doc").isNull() | (F.col("_names") != F.col("_doc")))
            .select("feed", "source_file", "header_line",
                    F.coalesce(same, F.lit(False)).alias("same_columns")))


def lag_profile(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines per observation month and arrival-delay bucket."""
    day = strict_date(spec.date) if spec.date_is_text else F.col(spec.date)
    d = lines.select(day.alias("day"), F.to_date("received_at").alias("arrived")).where(
        F.col("day").isNotNull())
    delay = F.datediff("arrived", "day")
    bucket = (F.when(delay < 0, "before_observation").when(delay <= 1, "same_or_next_day")
              .when(delay <= 14, "within_2_weeks").otherwise("late"))
    return (d.select(month_key("day").alias("year_month"), bucket.alias("bucket"), delay.alias("delay"))
            .groupBy("year_month", "bucket")
            .agg(F.count(F.lit(1)).alias("lines"), F.max("delay").cast("int").alias("max_delay_days")))


def file_lineage(feeds: Sequence[tuple[FeedSpec, DataFrame]], aliases: Mapping[str, str]) -> DataFrame:
    """Per place-month: files and lines of each feed behind it, latest arrival."""
    parts = None
    for spec, df in feeds:
        k = (with_keys(df, spec, aliases, "month")
             .where(F.col("country_norm").isNotNull() & F.col("year_month").isNotNull())
             .groupBy("country_norm", "year_month", "source_file")
             .agg(F.count(F.lit(1)).alias("_lines"), F.max("received_at").alias("_latest"))
             .withColumn("_feed", F.lit(spec.label)))
        parts = k if parts is None else parts.unionByName(k)
    labels = [spec.label for spec, _ in feeds]
    prefixes = {labels[0]: "who", labels[1]: "hist"} if len(labels) == 2 else {l: l.lower() for l in labels}
    aggs = []
    for label in labels:
        is_f = F.col("_feed") == label
        aggs.append(F.count(F.when(is_f, F.lit(1))).alias(f"{prefixes[label]}_files"))
    for label in labels:
        is_f = F.col("_feed") == label
        aggs.append(F.coalesce(F.sum(F.when(is_f, F.col("_lines"))), F.lit(0)).cast("bigint")
                    .alias(f"{prefixes[label]}_lines"))
    aggs.append(F.max("_latest").alias("latest_received_at"))
    return parts.groupBy("country_norm", "year_month").agg(*aggs)
