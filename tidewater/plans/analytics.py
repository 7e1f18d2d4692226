"""Analytics jobs over a folder of delivered-line tables.

Each job takes a Spark session and the folder of landed tables and returns a
lazy DataFrame; see :mod:`tidewater.plans.jobs` for the table layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.names import normalize_entity
from tidewater.operators import entities, quality, sketches, timeseries
from tidewater.operators.periods import to_periods, with_keys
from tidewater.operators.reconcile import merge_partials, partial_rows, summarize
from tidewater.plans import layers, reports
from tidewater.plans.jobs import feed_lines, golden, golden_once, silver
from tidewater.plans.revisions import changes
from tidewater.presets import COVID, HIST_SERIES, WHO_DAILY
from tidewater.session import checkpoint_dir, stored_once
from tidewater.sources.feeds import read_lines, read_table, table_path

A = COVID.aliases


def _feeds(spark, data_dir):
    lines = feed_lines(spark, data_dir)
    return [(WHO_DAILY, lines["who_daily"]), (HIST_SERIES, lines["hist_series"])]


def _who(spark, data_dir):
    return read_lines(spark, data_dir, WHO_DAILY)


def _hist(spark, data_dir):
    return read_lines(spark, data_dir, HIST_SERIES)


# --- names ------------------------------------------------------------------

def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of either feed with its join key and line count."""
    return entities.name_keys(_feeds(spark, data_dir), A)


def normalize_with_alias_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings keyed with the analysts' alias table instead."""
    return entities.keys_with_alias_table(_feeds(spark, data_dir), read_table(spark, data_dir, "name_aliases"))


def single_feed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys present in only one feed: candidates for new aliases."""
    return entities.single_feed_places(_feeds(spark, data_dir), A)


def place_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-feed codes used with more than one key."""
    return entities.code_conflicts(_who(spark, data_dir), WHO_DAILY, A)


# --- rollups ----------------------------------------------------------------

def who_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_periods(_who(spark, data_dir), WHO_DAILY, A, "month")


def hist_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_periods(_hist(spark, data_dir), HIST_SERIES, A, "month")


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary feed per place and ISO week; lines without a valid day skipped."""
    keyed = with_keys(_who(spark, data_dir), WHO_DAILY, A, "week").where(F.col("week_start").isNotNull())
    return keyed.groupBy("country_norm", "week_start").agg(
        F.sum("New_cases").alias("new_cases"), F.max("Cumulative_cases").alias("cumulative_cases"),
        F.sum("New_deaths").alias("new_deaths"), F.max("Cumulative_deaths").alias("cumulative_deaths"))


def region_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = with_keys(_who(spark, data_dir), WHO_DAILY, A, "month")
    return keyed.groupBy(F.col("WHO_region").alias("region"), "year_month").agg(
        F.sum("New_cases").alias("new_cases"), F.sum("New_deaths").alias("new_deaths"),
        F.count_distinct("country_norm").alias("places"))


def continent_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = with_keys(_hist(spark, data_dir).where(F.col("continent").isNotNull()), HIST_SERIES, A, "month")
    return keyed.groupBy("continent", "year_month").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.count_distinct("country_norm").alias("places"))


def world_vs_sum_of_places(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = with_keys(_hist(spark, data_dir), HIST_SERIES, A, "month")
    world = F.col("country_norm") == "WORLD"
    place = F.col("continent").isNotNull()
    out = keyed.groupBy("year_month").agg(
        F.sum(F.when(world, F.col("new_cases"))).alias("world_new_cases"),
        F.sum(F.when(place, F.col("new_cases"))).alias("places_new_cases"),
        F.count(F.when(world | place, F.lit(1))).alias("_n"))
    return out.where(F.col("_n") > 0).select(
        "year_month", "world_new_cases", "places_new_cases",
        (F.col("world_new_cases") - F.col("places_new_cases")).alias("gap"))


def testing_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = with_keys(_hist(spark, data_dir), HIST_SERIES, A, "month")
    out = keyed.groupBy("country_norm", "year_month").agg(
        F.sum("new_tests").alias("new_tests"), F.max("total_tests").alias("total_tests"),
        F.avg("positive_rate").alias("mean_positive_rate"),
        F.count("new_tests").alias("lines_with_tests"),
        (F.count("new_tests") + F.count("total_tests") + F.count("positive_rate")).alias("_n"))
    return out.where(F.col("_n") > 0).drop("_n")


def hospital_load_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = with_keys(_hist(spark, data_dir), HIST_SERIES, A, "month")
    out = keyed.groupBy("country_norm", "year_month").agg(
        F.max("hosp_patients").alias("peak_hosp"), F.avg("hosp_patients").alias("mean_hosp"),
        F.max("icu_patients").alias("peak_icu"),
        (F.count("hosp_patients") + F.count("icu_patients")).alias("_n"))
    return out.where(F.col("_n") > 0).drop("_n")


def population_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = (with_keys(_hist(spark, data_dir), HIST_SERIES, A, "month")
             .where(F.col("country_norm").isNotNull() & F.col("population").isNotNull()))
    vals = keyed.groupBy("country_norm", "year_month", "population").agg(F.count(F.lit(1)).alias("_n"))
    out = vals.groupBy("country_norm", "year_month").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.min("population").alias("min_population"),
        F.max("population").alias("max_population"), F.max(F.col("population") == 0).alias("has_zero"))
    return out.where(F.col("distinct_values") >= 2)


def stringency_growth_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = (with_keys(_hist(spark, data_dir), HIST_SERIES, A, "month")
             .where(F.col("country_norm").isNotNull() & F.col("year_month").isNotNull()))
    months = keyed.groupBy("country_norm", "year_month").agg(
        # as decimals: rounding in a mean of doubles would pass for variance
        F.avg(F.col("stringency_index").cast("decimal(18,6)")).cast("double").alias("s"), F.sum("new_cases").alias("c"))
    m = months.where(F.col("s").isNotNull() & F.col("c").isNotNull())
    out = m.groupBy("country_norm").agg(
        F.count(F.lit(1)).alias("months"), F.covar_pop("s", F.col("c").cast("double")).alias("_both"),
        F.var_pop("s").alias("_vs"), F.var_pop(F.col("c").cast("double")).alias("_vc"))
    # F.corr divides by zero for a place whose series is constant
    corr = F.when((F.col("_vs") > 0) & (F.col("_vc") > 0), F.col("_both") / (F.sqrt("_vs") * F.sqrt("_vc")))
    return out.where(F.col("months") >= 3).select("country_norm", "months", corr.alias("correlation"))


def reproduction_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile per place and year.

    Spark's ``percentile`` keeps a value→count map per group and merges it
    across tasks, so memory follows the distinct values of a group, not its
    lines."""
    h = _hist(spark, data_dir)
    keyed = h.select(normalize_entity("location", A).alias("country_norm"),
                     F.year("date").alias("year"), "reproduction_rate") \
        .where(F.col("country_norm").isNotNull() & F.col("reproduction_rate").isNotNull())
    out = keyed.groupBy("country_norm", "year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("reproduction_rate", [0.5, 0.9]).alias("_p"))
    return out.select("country_norm", "year", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


# --- daily series -----------------------------------------------------------

def cumulative_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = timeseries.daily(_who(spark, data_dir), WHO_DAILY, A, value=F.max("Cumulative_cases"))
    return timeseries.regressions(d, "value")


def rolling_7day_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    d = timeseries.daily(_who(spark, data_dir), WHO_DAILY, A, daily_new_cases=F.sum("New_cases"))
    n, mean = timeseries.trailing_mean(d, "daily_new_cases", 7)
    return d.select("country_norm", "day", "daily_new_cases", n.cast("int").alias("days_in_window"),
                    mean.alias("avg_7day"))


def smoothed_vs_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    d = timeseries.daily(_hist(spark, data_dir), HIST_SERIES, A, daily=F.sum("new_cases"),
                         supplied=F.max("new_cases_smoothed"))
    _, mean = timeseries.trailing_mean(d, "daily", 7)
    r = d.select("country_norm", F.col("day").alias("date"), "supplied", mean.alias("recomputed"))
    off = F.abs(F.col("supplied") - F.col("recomputed")) > F.greatest(
        F.lit(1.0), F.lit(0.25) * F.abs(F.col("recomputed")))
    return r.where(F.col("supplied").isNotNull() & F.col("recomputed").isNotNull() & off)


def flow_cumulative_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.flow_drift(who_monthly_rollup(spark, data_dir))


def conflicting_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_days(_who(spark, data_dir), WHO_DAILY, A,
                                    ["New_cases", "Cumulative_cases", "New_deaths", "Cumulative_deaths"])


# --- silver and golden analytics -------------------------------------------

def feed_overlap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    src = F.col("data_sources")
    return s.groupBy("year_month").agg(
        F.count(F.when(src == "WHO+HISTORICAL", 1)).alias("both_feeds"),
        F.count(F.when(src == "WHO", 1)).alias("who_only"),
        F.count(F.when(src == "HISTORICAL", 1)).alias("hist_only"))


def precedence_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    aggs, rows = [], []
    for i, rule in enumerate(COVID.precedence[:4]):
        who, hist = (F.col(c) for c in rule.sources)
        aggs += [F.count(F.when(who.isNotNull(), 1)).alias(f"w{i}"),
                 F.count(F.when(who.isNull() & hist.isNotNull(), 1)).alias(f"h{i}"),
                 F.count(F.when(who.isNull() & hist.isNull(), 1)).alias(f"m{i}")]
        rows.append(f"'{rule.out}', w{i}, h{i}, m{i}")
    stack = f"stack({len(rows)}, {', '.join(rows)}) AS (measure, from_who, from_hist, missing)"
    return s.agg(*aggs).selectExpr(stack)


def feed_disagreement(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    s = silver(spark, data_dir)
    w, h = F.col("who_new_cases"), F.col("hist_new_cases")
    rows = s.where((F.col("data_sources") == "WHO+HISTORICAL") & w.isNotNull() & h.isNotNull()
                   & ~((w == 0) & (h == 0)))
    rel = F.abs(w - h).cast("double") / F.greatest(F.abs(w), F.abs(h)).cast("double")
    return (rows.select("country_norm", "year_month", "who_new_cases", "hist_new_cases", rel.alias("rel_diff"))
            .where(F.col("rel_diff") > F.lit(float(threshold))))


def first_reported_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.first_positive(golden(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.month_over_month(golden_once(spark, data_dir))


def monthly_rank_cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.league_table(golden(spark, data_dir))


def peak_month_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.peak_month(golden(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.month_gaps(golden_once(spark, data_dir))


def kpi_places_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals over real places: regional totals and unnamed rows out."""
    h = _hist(spark, data_dir)
    regions = (h.where(F.col("iso_code").startswith("AGG_") & F.col("continent").isNull())
               .select(normalize_entity("location", A).alias("country_norm"))
               .where(F.col("country_norm").isNotNull()).distinct())
    g = golden(spark, data_dir).where(F.col("country_norm").isNotNull()).join(regions, "country_norm", "left_anti")
    return g.agg(F.sum("final_new_cases").alias("total_cases"), F.sum("final_new_deaths").alias("total_deaths"),
                 F.avg("case_fatality_rate").alias("avg_cfr"), F.count_distinct("country_norm").alias("places"))


# --- lineage and history ----------------------------------------------------

def golden_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_lineage(_feeds(spark, data_dir), A)


DEFAULT_CUTOFF = "2023-01-01 00:00:00"
DEFAULT_BEFORE = "2022-01-01 00:00:00"


def _ts(value) -> F.Column:
    if isinstance(value, dt.datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(str(value)))


def golden_as_of(spark: SparkSession, data_dir: str, cutoff) -> DataFrame:
    lines = {name: df.where(F.col("received_at") <= _ts(cutoff))
             for name, df in feed_lines(spark, data_dir).items()}
    return layers.golden(lines)


def as_of_golden(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The golden table as it stood from the files that had arrived by ``cutoff``."""
    return golden_as_of(spark, data_dir, cutoff)


def golden_change_report(spark: SparkSession, data_dir: str, before=DEFAULT_BEFORE,
                         after=DEFAULT_CUTOFF) -> DataFrame:
    """Named place-months added, removed or changed between two cut-offs.

    The lines are rolled up once, apart for each span of arrival."""
    span = F.when(F.col("received_at") <= _ts(before), 0).when(F.col("received_at") <= _ts(after), 1)
    parts = None
    for spec, lines in _feeds(spark, data_dir):
        part = partial_rows(lines.withColumn("_span", span).where("_span IS NOT NULL"), spec, A, COVID.keys, "_span")
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)
    parts = stored_once(parts)
    return changes(*[summarize(merge_partials(rows, COVID), COVID) for rows in (parts.where("_span = 0"), parts)])


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeat_report(_feeds(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.manifest_status(read_table(spark, data_dir, "feed_files"),
                                   quality.landed_counts(_feeds(spark, data_dir)))


def header_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = {spec.name: spec.column_names for spec in COVID.feeds}
    return quality.header_mismatches(read_table(spark, data_dir, "feed_files"), orders)


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lag_profile(_who(spark, data_dir), WHO_DAILY)


# --- sketches ---------------------------------------------------------------

def approx_distinct_places_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [with_keys(df, spec, A, "month").select("country_norm", "year_month")
             for spec, df in _feeds(spark, data_dir)]
    keyed = parts[0].unionByName(parts[1]).where(F.col("country_norm").isNotNull())
    est = sketches.distinct_estimate(keyed, "year_month", "country_norm", 0.01)
    return est.select("year_month", F.col("estimate").alias("places_estimate"))


def approx_cfr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.quantiles(golden(spark, data_dir), "case_fatality_rate", [0.5, 0.9, 0.99],
                              ["p50", "p90", "p99"])


def heavy_hitter_reporters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    keyed = _who(spark, data_dir).select(normalize_entity("Country", A).alias("country_norm"))
    return sketches.heavy_hitters(keyed, "country_norm", share)


def sample_lines_by_region(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of primary-feed lines (every region
    sampled at the same rate); the draw hashes each line's file and row
    position."""
    raw = spark.read.parquet(table_path(data_dir, WHO_DAILY.name))
    ident = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in WHO_DAILY.lines_schema]
    return sketches.sample_lines(raw, fraction, seed, ident).select(*cols)


# --- alias graphs -----------------------------------------------------------

def alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alias key resolved through its chain to a final name, cycles flagged."""
    from tidewater.operators.aliases import alias_edges, resolve_chains
    return resolve_chains(alias_edges(read_table(spark, data_dir, "name_aliases")))


def name_equivalence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling linked by alias entries, grouped into connected classes."""
    from tidewater.operators.aliases import alias_components
    return alias_components(read_table(spark, data_dir, "name_aliases"))


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias names whose entries disagree on the target, for analysts to settle."""
    return entities.alias_conflicts(read_table(spark, data_dir, "name_aliases"))


def map_rates_by_shape(spark: SparkSession, data_dir: str, year: str = "2024") -> DataFrame:
    """Death rate of every base-map shape, places matched by normalised name."""
    return reports.rates_by_shape(golden_once(spark, data_dir), read_table(spark, data_dir, "map_names"), A, year)


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks in which a place's new cases exceed its own mean."""
    return timeseries.waves(weekly_rollup(spark, data_dir))


# --- models -----------------------------------------------------------------

def forecast_next_month_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's new cases per place from a trend over its recent months."""
    from tidewater.operators.models import forecast_next
    return forecast_next(golden(spark, data_dir), "final_new_cases")


def daily_anomaly_model(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Primary-feed place-days scored against each place's weekday pattern."""
    from tidewater.operators.models import daily_anomalies
    d = timeseries.daily(_who(spark, data_dir), WHO_DAILY, A, daily_new_cases=F.sum("New_cases"))
    return daily_anomalies(d, "daily_new_cases", threshold)


def _folded_names(df: DataFrame, col: str) -> DataFrame:
    from tidewater.functions.names import fold_name
    return df.select(fold_name(col).alias("name")).where(F.col("name").isNotNull()).distinct()


def place_match_model(spark: SparkSession, data_dir: str, max_distance: float = 0.7,
                      holdout: float = 0.25) -> DataFrame:
    """Candidate spelling pairs across the feeds, labelled by the alias
    table, scored by a logistic-regression matcher trained on the pairs
    outside a deterministic hold-out share."""
    from tidewater.operators.aliases import alias_edges
    from tidewater.operators.models import candidate_pairs, pair_features, score_pairs, train_matcher
    who = _folded_names(_who(spark, data_dir), "Country")
    hist = _folded_names(_hist(spark, data_dir), "location")
    edges = alias_edges(read_table(spark, data_dir, "name_aliases"))
    # every alias entry with one spelling in each feed is a candidate, however unlike the two are
    known = edges.select(F.col("key").alias("a"), F.col("target").alias("b"))
    known = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = known.join(who.select(F.col("name").alias("a")), "a", "left_semi").join(hist.select(F.col("name").alias("b")), "b", "left_semi")
    pairs = pair_features(candidate_pairs(who, hist, known, max_distance).where("a <> b"))

    def canon(c):
        e = edges.select(F.col("key").alias(f"_k{c}"), F.col("target").alias(f"_t{c}"))
        return e, F.coalesce(F.col(f"_t{c}"), F.col(c))

    ea, ca = canon("a")
    eb, cb = canon("b")
    labelled = (pairs.join(ea, pairs["a"] == ea["_ka"], "left").join(eb, pairs["b"] == eb["_kb"], "left")
                .select(*pairs.columns, (ca == cb).cast("double").alias("label")))
    split = F.when(F.pmod(F.xxhash64("a", "b"), F.lit(1000)) < int(holdout * 1000), "holdout").otherwise("train")
    # Materialise the (small) labelled pairs once: the solver's iterations
    # would otherwise recompute the hashing join each pass.
    checkpoint_dir(spark)
    labelled = labelled.withColumn("split", split).checkpoint(eager=True)
    model = train_matcher(labelled.where(F.col("split") == "train"))
    return score_pairs(model, labelled).withColumnRenamed("a", "who_name").withColumnRenamed("b", "hist_name")


def fuzzy_name_clusters(spark: SparkSession, data_dir: str, max_distance: float = 0.5) -> DataFrame:
    """Clusters of similar spellings that span both feeds, among places found in
    only one, each with a proposed canonical name (the member with most lines).
    Spellings that the alias table already links are left out."""
    from tidewater.operators.aliases import alias_edges
    from tidewater.operators.models import spelling_clusters
    single = single_feed_places(spark, data_dir).select(
        F.col("country_norm").alias("name"), "only_in", "lines")
    known = alias_edges(read_table(spark, data_dir, "name_aliases"))
    clusters = spelling_clusters(single, known, max_distance)
    j = clusters.join(single, "name")
    best = j.groupBy("group_name").agg(F.max(F.struct("lines", F.col("name"))).alias("_b"))
    return (j.join(best, "group_name")
            .select("name", F.col("group_name").alias("cluster"), F.col("group_size").alias("cluster_size"),
                    "only_in", "lines", F.col("_b.name").alias("proposed_canonical")))


# --- series for models ------------------------------------------------------

def complete_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place's daily running total and new cases without gaps, from the latest delivery of each day."""
    days = with_keys(_who(spark, data_dir), WHO_DAILY, A, "day").where("country_norm IS NOT NULL AND day IS NOT NULL")
    last = days.groupBy("country_norm", "day").agg(F.max(F.struct("received_at", "Cumulative_cases"))["Cumulative_cases"].alias("total"))
    return timeseries.complete_days(last.where("total IS NOT NULL"))


def nowcast_new_cases(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """New cases per region and month as reported by a month's start, as estimated then, and as they turned out."""
    lines = with_keys(_who(spark, data_dir), WHO_DAILY, A, "day").where("day IS NOT NULL")
    return timeseries.nowcast(lines.select(F.col("WHO_region").alias("region"), "day", "received_at", "New_cases"), as_of)
