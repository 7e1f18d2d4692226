import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tidewater.operators import quality
from tidewater.plans import layers
from tidewater.plans.incremental import land_new_files, upsert_files
from tidewater.plans.table_jobs import who_current_rows
from tidewater.presets import COVID, WHO_DAILY
from tidewater.sources.tables import Environment, drop_environment, drop_table, find_version, publish, read_layer, read_versioned, replace_table, stored_versions
from tests.fixtures import GOLDEN, approx_rows, hist_lines, who_lines


def _feeds(spark):
    return {"who_daily": who_lines(spark), "hist_series": hist_lines(spark)}


def _rows(df, drop=()):
    return sorted(map(str, df.drop(*drop).collect()))


def test_refresh_writes_four_tables_and_reruns_the_same(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), "t1")
    names = layers.refresh(spark, _feeds(spark), env)
    assert names == ["t1_bronze.who_covid_daily", "t1_bronze.covid_historical_series",
                     "t1_silver.covid_unified", "t1_golden.covid_summary_by_country"]
    g1 = read_layer(spark, env, "golden", "covid_summary_by_country")
    assert approx_rows(g1.collect()) == approx_rows(GOLDEN)
    b1 = _rows(read_layer(spark, env, "bronze", "who_covid_daily"), ["_ingested_at"])
    layers.refresh(spark, _feeds(spark), env)
    assert _rows(read_layer(spark, env, "bronze", "who_covid_daily"), ["_ingested_at"]) == b1
    assert approx_rows(read_layer(spark, env, "golden", "covid_summary_by_country").collect()) == \
        approx_rows(GOLDEN)
    bronze = read_layer(spark, env, "bronze", "who_covid_daily")
    assert bronze.select("_ingested_at").distinct().count() == 1
    assert bronze.count() == 10


def test_months_of_a_small_table_are_written_by_several_tasks(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), "spread")
    rows = spark.range(40_000).select(F.format_string("2024-%02d", F.col("id") % 12 + 1).alias("month"), F.xxhash64("id").alias("value"))
    publish(rows, env, "silver", "months", F.col("month"))
    written = find_version(spark, env, "silver", "months").rows(spark)
    tasks = written.select(F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)).distinct().count()
    assert tasks > 1 and written.count() == 40_000


def test_environments_are_isolated(spark):
    root = tempfile.mkdtemp(prefix="tw-root-")
    a, b = Environment(root, "enva"), Environment(root, "envb")
    layers.refresh(spark, _feeds(spark), a)
    layers.refresh(spark, {"who_daily": who_lines(spark).limit(3), "hist_series": hist_lines(spark)}, b)
    assert read_layer(spark, a, "bronze", "who_covid_daily").count() == 10
    assert read_layer(spark, b, "bronze", "who_covid_daily").count() == 3


def test_failed_stage_is_reported(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), "t3")
    bad = {"who_daily": who_lines(spark).drop("Country"), "hist_series": hist_lines(spark)}
    try:
        layers.refresh(spark, bad, env)
    except layers.StageFailed as exc:
        assert exc.stage == "bronze.who_covid_daily"
    else:
        raise AssertionError("expected a stage failure")
    assert not spark.catalog.tableExists("t3_silver.covid_unified")


def _deliveries(spark):
    t0 = dt.datetime(2025, 1, 1)
    parts = [who_lines(spark, source_file=f"raw/who_daily/f{i}.csv", received_at=t0 + dt.timedelta(days=i))
             for i in range(4)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_incremental_landing_after_a_stopped_run(spark, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), f"t4{mode}")
    lines = _deliveries(spark)
    # an earlier run that stopped after landing two of the four files
    land_new_files(spark, lines.where(F.col("source_file").isin("raw/who_daily/f0.csv", "raw/who_daily/f2.csv")),
                   WHO_DAILY, env)
    land_new_files(spark, lines, WHO_DAILY, env)
    land_new_files(spark, lines, WHO_DAILY, env)  # a replay changes nothing
    got = read_layer(spark, env, "bronze", "who_covid_daily")
    want = layers.bronze_frame(lines, WHO_DAILY)
    assert _rows(got, ["_ingested_at"]) == _rows(want, ["_ingested_at"])


def test_upsert_order_and_replay_do_not_matter(spark):
    lines = _deliveries(spark)
    # a later delivery revises one place-day
    t9 = dt.datetime(2025, 2, 1)
    rev = who_lines(spark, rows=[("2024-01-10", "US", "United States of America", "AMR", 7, 7, 7, 7)],
                    source_file="raw/who_daily/rev.csv", received_at=t9)
    rows = who_current_rows(lines.unionByName(rev))
    e1 = Environment(tempfile.mkdtemp(prefix="tw-root-"), "t5")
    e2 = Environment(tempfile.mkdtemp(prefix="tw-root-"), "t6")
    for n in (3, 1, 0, 2, 1):  # one delivery at a time, in another order, one of them twice
        upsert_files(spark, rows.where(F.col("source_file") == f"raw/who_daily/f{n}.csv"), ["country_norm", "day"], e1, "silver", "cur")
    for e in (e1, e2):
        upsert_files(spark, rows, ["country_norm", "day"], e, "silver", "cur")
    a = read_versioned(spark, e1, "silver", "cur")
    b = read_versioned(spark, e2, "silver", "cur")
    assert _rows(a) == _rows(b)
    us = a.where((F.col("country_norm") == "UNITED STATES") & (F.col("day") == dt.date(2024, 1, 10))).first()
    assert us["New_cases"] == 7 and us["source_file"] == "raw/who_daily/rev.csv"
    assert a.groupBy("country_norm", "day").count().where("count > 1").count() == 0


def test_a_replace_leaves_nothing_of_the_old_table(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), "t7")
    for name in ("raw/f1.csv", "raw/f2.csv"):
        layers.ingest(who_lines(spark, source_file=name), WHO_DAILY, env)
    rows = read_layer(spark, env, "bronze", "who_covid_daily")
    assert {r["_source_file"] for r in rows.select("_source_file").distinct().collect()} == {name}


def test_unfinished_versions_are_ignored_and_open_reads_survive(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), "t8")
    replace_table(spark.range(5), env, "silver", "numbers")
    before = read_layer(spark, env, "silver", "numbers")
    # as if a later write had stopped half-way: a folder without a list of parts
    os.makedirs(f"{env.location('silver', 'numbers')}/v000000000009-1/data")
    spark.sql("DROP VIEW t8_silver.numbers")  # as a new session would find it
    assert read_layer(spark, env, "silver", "numbers").count() == 5
    replace_table(read_layer(spark, env, "silver", "numbers").where("id < 2"), env, "silver", "numbers")
    assert read_layer(spark, env, "silver", "numbers").count() == 2
    assert before.count() == 5


def test_refreshes_at_the_same_time_leave_a_valid_table(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), "t9")
    replace_table(spark.range(1), env, "silver", "numbers")
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda n: replace_table(spark.range(n), env, "silver", "numbers"), (10, 20, 30)))
    assert read_layer(spark, env, "silver", "numbers").count() in (10, 20, 30)


def test_drops_last_and_spare_other_environments(spark):
    root = tempfile.mkdtemp(prefix="tw-root-")
    a, b = Environment(root, "dropa"), Environment(root, "dropb")
    for env in (a, b):
        for table in ("one", "two"):
            replace_table(spark.range(3), env, "silver", table)
    drop_table(spark, a, "silver", "one")
    assert read_versioned(spark, a, "silver", "one") is None
    two = find_version(spark, a, "silver", "two")
    drop_environment(spark, a)
    assert read_versioned(spark, a, "silver", "two") is None and stored_versions(spark, a, "silver", "two") == []
    assert not os.path.exists(f"{two.base}/{two.name}")  # this run wrote it
    assert read_layer(spark, b, "silver", "one").count() == 3
    replace_table(spark.range(4), a, "silver", "one")
    assert read_layer(spark, a, "silver", "one").count() == 4


def test_conflicting_days_deal_lines_once(spark):
    line = lambda cases, day="2024-01-05", name="Peru": (day, "PE", name, "AMR", cases, None, None, None)
    lines = who_lines(spark, [line(1), line(1), line(None), line(1, name="Chile"), line(2, "x")], "a").unionByName(
        who_lines(spark, [line(1), line(3), line(1, name="Chile")], "b"))
    found = quality.conflicting_days(lines, WHO_DAILY, COVID.aliases, ["New_cases", "Cumulative_cases", "New_deaths", "Cumulative_deaths"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan
    assert [tuple(r)[2:] for r in found.collect()] == [(3, 5, 2)]


def test_repeats_collapse_after_lines_are_dealt(spark):
    found = quality.dedupe(who_lines(spark))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted(r["copies"] for r in found.collect()) == [1] * 8 + [2]


def test_rows_of_one_named_part_are_written_where_they_lie(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-tables-"), "named")
    publish(spark.range(6).repartition(3), env, "bronze", "numbers", "all", ["all"])
    publish(spark.range(9).repartition(3), env, "bronze", "numbers", "all", ["all"])
    version = find_version(spark, env, "bronze", "numbers")
    assert list(version.parts) == ["all"] and version.rows(spark).count() == 9
    assert len(version.rows(spark).inputFiles()) == 3
