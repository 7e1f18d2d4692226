"""How published figures change: histories, restatements and withdrawn deliveries.

Later deliveries revise earlier ones.  These jobs keep what was current when, list
which golden figures each month's deliveries changed, and take faulty deliveries back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_key
from tidewater.operators.periods import ENTITY, MONTH, with_keys
from tidewater.operators.reconcile import reconcile_frames, summarize
from tidewater.plans.incremental import merge_files, remove_files, update_golden, update_silver
from tidewater.plans.jobs import environment, feed_lines
from tidewater.presets import COVID, WHO_DAILY, FeedSpec
from tidewater.session import stored_once
from tidewater.sources.feeds import read_lines
from tidewater.sources.tables import Environment, find_version, follow, month_part, read_layer, read_versioned, replace_table

FINALS = ["final_new_cases", "final_new_deaths", "final_cumulative_cases", "final_cumulative_deaths"]
WHO_COUNTS = ["New_cases", "Cumulative_cases", "New_deaths", "Cumulative_deaths"]


def place_days(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines with a place and a real day, keyed by both."""
    return with_keys(lines, spec, COVID.aliases, "day").where(F.col(ENTITY).isNotNull() & F.col("day").isNotNull())


# --- each place-day once -------------------------------------------------------

def latest_days(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per place-day: each measure's greatest value in the day's last delivery."""
    sources = sorted({m.source for m in spec.measures})
    # NULL sorts lowest, so a measure that the last delivery leaves out stays NULL
    last = [F.max(F.struct("received_at", c))[c].alias(f"{spec.label}__{c}") for c in sources]
    days = place_days(lines, spec).groupBy(ENTITY, "day").agg(*last)
    return days.withColumn(MONTH, month_key("day")).withColumn("_feed", F.lit(spec.label)).drop("day")


def golden_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows in which repeated and revised lines don't inflate the totals."""
    lines = feed_lines(spark, data_dir)
    return summarize(reconcile_frames([(spec, latest_days(lines[spec.name], spec)) for spec in COVID.feeds]), COVID)


# --- versions of a place-day ---------------------------------------------------

def versions(states: DataFrame) -> DataFrame:
    """Spans in which the counts of a place-day stayed the same."""
    order = Window.partitionBy(ENTITY, "day")
    counts = F.struct(*WHO_COUNTS)
    rows = states.withColumn("_before", F.lag(counts).over(order.orderBy("received_at")))
    begins = rows.where(F.col("_before").isNull() | ~counts.eqNullSafe(F.col("_before")))
    until = F.lead("received_at").over(order.orderBy("received_at"))
    return begins.select(ENTITY, "day", F.col("received_at").alias("valid_from"), until.alias("valid_to"), *WHO_COUNTS)


def merge_history(spark: SparkSession, lines: DataFrame, env: Environment) -> DataFrame:
    """Merge primary-feed files that an environment's history lacks; returns the history.

    What each delivery reported is stored too, because a late delivery can split a span.  Only months that new files
    touch are rewritten."""
    keys = [ENTITY, "day", "received_at"]

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new.select(*keys, *WHO_COUNTS)
        rows = rows if old is None else old.unionByName(rows)
        return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in WHO_COUNTS])

    merge_files(spark, place_days(lines, WHO_DAILY).select(*keys, *WHO_COUNTS, "source_file"), env, "silver", "who_reported_states", "day", merge)
    states = find_version(spark, env, "silver", "who_reported_states")
    follow(spark, env, "silver", "who_revision_history", states, versions, month_part(month_key("day")))
    return read_layer(spark, env, "silver", "who_revision_history")


def who_revision_history(spark: SparkSession, data_dir: str, root: str | None = None, env: str | None = None) -> DataFrame:
    """Every version of each primary-feed place-day and when it was current."""
    return merge_history(spark, read_lines(spark, data_dir, WHO_DAILY), environment(spark, root, env))


# --- restated golden figures ---------------------------------------------------

def restatements(lines: dict[str, DataFrame]) -> DataFrame:
    """Golden place-months that each month's deliveries added or changed.

    Lines are rolled up per place-month and month of arrival; running totals over the
    arrival months then give every refresh's figures without a rebuild for each."""
    frames = []
    for spec in COVID.feeds:
        keyed = with_keys(lines[spec.name], spec, COVID.aliases, "month").where(F.col(ENTITY).isNotNull() & F.col(MONTH).isNotNull())
        frames.append(keyed.groupBy(ENTITY, MONTH, month_key("received_at").alias("refresh_month")).agg(
            F.lit(True).alias(f"_has_{spec.label}"),
            *[(F.sum if m.how == "sum" else F.max)(m.source).alias(m.out) for m in spec.measures if m.how != "avg"]))
    both = frames[0].join(frames[1], [ENTITY, MONTH, "refresh_month"], "full")
    so_far = Window.partitionBy(ENTITY, MONTH).orderBy("refresh_month").rowsBetween(Window.unboundedPreceding, 0)
    running = {m.out: (F.sum if m.how == "sum" else F.max)(m.out).over(so_far) for spec in COVID.feeds for m in spec.measures if m.how != "avg"}
    labels = [F.when(F.max(f"_has_{spec.label}").over(so_far), F.lit(spec.label)) for spec in COVID.feeds]
    rows = both.select(ENTITY, MONTH, "refresh_month", F.concat_ws("+", *labels).alias("data_sources"),
                       *[column.alias(name) for name, column in running.items()])
    chosen = {rule.out: F.coalesce(*rule.sources) for rule in COVID.precedence if rule.out in FINALS}
    rows = rows.select("refresh_month", ENTITY, MONTH, "data_sources", *[chosen[c].alias(c) for c in FINALS])
    values = F.struct("data_sources", *FINALS)
    rows = rows.withColumn("_before", F.lag(values).over(Window.partitionBy(ENTITY, MONTH).orderBy("refresh_month")))
    change = F.when(F.col("_before").isNull(), "added").when(~values.eqNullSafe(F.col("_before")), "changed")
    return rows.withColumn("change", change).where("change IS NOT NULL").select(
        "refresh_month", ENTITY, MONTH, "change", "data_sources", *FINALS,
        *[F.col("_before")[c].alias(c.replace("final_", "previous_")) for c in FINALS])


def extend_log(spark: SparkSession, lines: dict[str, DataFrame], env: Environment) -> DataFrame:
    """Bring an environment's restatement log up to date with all lines; returns the whole log.

    The newest logged month may have been under way when it was logged, so it is logged anew."""
    log, new = read_versioned(spark, env, "golden", "restatement_log"), restatements(lines)
    newest = None if log is None else log.agg(F.max("refresh_month")).first()[0]
    if newest is not None:
        new = log.where(F.col("refresh_month") < newest).unionByName(new.where(F.col("refresh_month") >= newest))
    replace_table(new, env, "golden", "restatement_log")
    return read_layer(spark, env, "golden", "restatement_log")


def golden_restatement_log(spark: SparkSession, data_dir: str, root: str | None = None, env: str | None = None) -> DataFrame:
    """Add the refreshes that an environment's log lacks; returns the whole log."""
    return extend_log(spark, feed_lines(spark, data_dir), environment(spark, root, env))


# --- withdrawn deliveries ------------------------------------------------------

def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Named place-months added, removed or changed between two golden tables."""
    def side(golden: DataFrame, tag: str) -> DataFrame:
        named = golden.where(F.col(ENTITY).isNotNull() & F.col(MONTH).isNotNull())
        return named.select(ENTITY, MONTH, F.struct("data_sources", *FINALS).alias(tag))

    change = (F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed")
              .when(~F.col("a").eqNullSafe(F.col("b")), "changed"))
    both = side(before, "b").join(side(after, "a"), [ENTITY, MONTH], "full")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        ENTITY, MONTH, "change", F.col("b.final_new_cases").alias("cases_before"), F.col("a.final_new_cases").alias("cases_after"),
        F.col("b.final_new_deaths").alias("deaths_before"), F.col("a.final_new_deaths").alias("deaths_after"))


def withdraw(spark: SparkSession, files: DataFrame, env: Environment) -> DataFrame:
    """Take deliveries (``feed, source_file``) out of an environment's tables for good.

    Bronze keeps them on its list of files, so later loads leave them out; silver and golden follow in the months
    concerned.  Returns the golden place-months that changed."""
    before = read_layer(spark, env, "golden", COVID.golden_table)
    files = stored_once(files.select("feed", "source_file"))  # working them out may take all lines, and each feed needs them
    for spec in COVID.feeds:
        remove_files(spark, files.where(F.col("feed") == spec.name), spec, env)
    update_silver(spark, env)
    update_golden(spark, env)
    return changes(before, read_layer(spark, env, "golden", COVID.golden_table))
