"""Loads that take in only new files: what they rewrite, skip and make up for."""

import datetime as dt
import os
import tempfile

import pytest

from tidewater.plans import jobs, layers, revisions
from tidewater.plans.incremental import known_loads, land_new_files, mark_touched, remove_files, take_in, upsert_files
from tidewater.plans.table_jobs import who_current_rows
from tidewater.presets import COVID, HIST_SERIES, WHO_DAILY
from tidewater.sources.tables import Environment, drop_environment, find_version, read_layer, read_versioned, stored_versions
from tidewater.streaming import jobs as sj
from tests.fixtures import approx_rows, hist_lines, who_lines

GOLDEN = ("golden", COVID.golden_table)


@pytest.fixture
def env():
    return Environment(tempfile.mkdtemp(prefix="tw-root-"), "steps")


def _who(spark, name, *days, place="Peru", cases=5):
    return who_lines(spark, [(day, "PE", place, "AMR", cases, cases, 0, 0) for day in days], name, dt.datetime(2024, 6, 1))


def _hist(spark, name, *days, place="Peru", population=10):
    return hist_lines(spark, [(place, day, 9, 9, 0, 0, population) for day in days], name, dt.datetime(2024, 6, 1))


def _both(who, hist):
    return {"who_daily": who, "hist_series": hist}


def _all(*frames):
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _same_as_a_rebuild(spark, env, who, hist):
    want = layers.golden(_both(who, hist))
    got = read_layer(spark, env, *GOLDEN).select(*want.columns)
    return approx_rows(got.collect()) == approx_rows(want.collect())


def test_new_files_change_their_own_months_only(spark, env):
    who, hist = _who(spark, "w1", "2024-01-10", "2024-02-10"), _hist(spark, "h1", "2024-01-10", "2024-03-10", population=10)
    layers.refresh(spark, _both(who, hist), env)
    tables = [GOLDEN, ("silver", COVID.silver_table)]
    before = {t: find_version(spark, env, *t).parts for t in tables}
    loads = known_loads(spark, env)
    more_who = _all(who, _who(spark, "w2", "2024-02-11", "bad day", place="Chile"))
    more_hist = _all(hist, _hist(spark, "h2", "2024-02-20", population=30))
    take_in(spark, _both(more_who, more_hist), env)
    for table in tables:
        after = find_version(spark, env, *table).parts
        assert {k for k in after if after[k] != before[table].get(k)} == {"2024-02", "none"}
    assert _same_as_a_rebuild(spark, env, more_who, more_hist)
    touched = {(r["country_norm"], r["year_month"]) for r in mark_touched(spark, env, loads).where("touched").collect()}
    assert touched == {("CHILE", "2024-02"), ("CHILE", None), ("PERU", "2024-02")}
    versions = stored_versions(spark, env, *GOLDEN)
    take_in(spark, _both(more_who, more_hist), env)  # nothing new
    assert stored_versions(spark, env, *GOLDEN) == versions


def test_one_file_at_a_time_equals_a_rebuild(spark, env):
    # populations whose mean over the month depends on every line
    hist = [_hist(spark, f"h{n}", "2024-01-10", "2024-01-11", population=n * n) for n in range(1, 4)]
    who = [_who(spark, f"w{n}", "2024-01-10", None, place=place) for n, place in enumerate(["Peru", None, "Viet Nam"])]
    for w, h in zip(who, hist):
        take_in(spark, _both(w, h), env)
    assert _same_as_a_rebuild(spark, env, _all(*who), _all(*hist))


def test_a_run_that_stopped_after_landing_is_made_up_for(spark, env):
    who, hist = _who(spark, "w1", "2024-01-10"), _hist(spark, "h1", "2024-01-10")
    layers.refresh(spark, _both(who, hist), env)
    more = _all(who, _who(spark, "w2", "2024-01-11", "2024-04-01"))
    land_new_files(spark, more, WHO_DAILY, env)  # stopped here
    take_in(spark, _both(more, hist), env)
    assert _same_as_a_rebuild(spark, env, more, hist)


def test_removed_files_leave_and_stay_out(spark, env):
    good, bad, hist = _who(spark, "w1", "2024-01-10"), _who(spark, "w2", "2024-01-11", "2024-02-01"), _hist(spark, "h1", "2024-01-10")
    for lines in (good, bad):
        take_in(spark, _both(lines, hist), env)
    first_load = next(iter(find_version(spark, env, "bronze", WHO_DAILY.bronze_table).parts))
    files = spark.createDataFrame([("who_daily", "w2"), ("who_daily", "never landed")], "feed string, source_file string")
    revisions.withdraw(spark, files, env)
    assert first_load in find_version(spark, env, "bronze", WHO_DAILY.bronze_table).parts  # it held no withdrawn file
    take_in(spark, _both(_all(good, bad), hist), env)
    assert _same_as_a_rebuild(spark, env, good, hist)
    remove_files(spark, files, HIST_SERIES, env)  # none of its files
    assert read_layer(spark, env, "bronze", HIST_SERIES.bronze_table).count() == 1


def test_a_merge_rewrites_only_months_of_new_files(spark, env):
    rows = who_current_rows(_all(_who(spark, "w1", "2024-01-10", "2024-02-10"), _who(spark, "w2", "2024-03-10")))
    upsert_files(spark, rows, ["country_norm", "day"], env, "silver", "cur")
    before = find_version(spark, env, "silver", "cur").parts
    later = who_current_rows(who_lines(spark, [("2024-02-10", "PE", "Peru", "AMR", None, 7, 0, 0)], "w3", dt.datetime(2024, 7, 1)))
    upsert_files(spark, _all(rows, later), ["country_norm", "day"], env, "silver", "cur")
    after = find_version(spark, env, "silver", "cur").parts
    assert {k for k in after if after[k] != before[k]} == {"2024-02"}
    cases = {str(r["day"]): r["New_cases"] for r in read_layer(spark, env, "silver", "cur").collect()}
    assert cases == {"2024-01-10": 5, "2024-02-10": None, "2024-03-10": 5}


def test_tables_are_views_in_sql(spark, env):
    for day in ("2024-01-10", "2024-02-10"):
        take_in(spark, _both(_who(spark, day, day), _hist(spark, day, day)), env)
    assert spark.sql("SELECT year_month FROM steps_golden.covid_summary_by_country WHERE final_new_cases = 5").count() == 2


def test_earlier_versions_stay_readable(spark, env):
    names = {}
    for year in (2023, 2024):
        take_in(spark, _both(_who(spark, f"w{year}", f"{year}-01-10", cases=year), _hist(spark, f"h{year}", f"{year}-01-10")), env)
        names[year] = stored_versions(spark, env, *GOLDEN)[-1]
    assert read_versioned(spark, env, *GOLDEN, names[2023]).count() == 1
    drawn = jobs.dashboard_history(spark, names, env.env, env.root).where("widget = 'total_cases'")
    assert {(r["refresh_year"], r["value"]) for r in drawn.collect()} == {(2023, 2023.0), (2024, 4047.0)}


def _arrive(folder, df, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_streams_continue_what_batch_loads_began_and_start_afresh_after_a_drop(spark, env):
    folders = {spec.name: tempfile.mkdtemp(prefix=f"tw-{spec.name}-") for spec in COVID.feeds}
    other = Environment(env.root, "other")
    who = [_who(spark, f"w{n}", f"2024-0{n}-10", "2024-05-01") for n in range(1, 4)]
    hist = _hist(spark, "h1", "2024-01-10")
    for e in (env, other):
        layers.refresh(spark, _both(_all(*who[:2]), hist), e)
    revisions.withdraw(spark, spark.createDataFrame([("who_daily", "w2")], "feed string, source_file string"), env)
    for n, lines in enumerate(who):
        _arrive(folders["who_daily"], lines, f"d{n}")
    _arrive(folders["hist_series"], hist, "d0")
    for _ in range(2):  # a restart adds nothing
        sj.stream_layers(spark, folders, env)
    assert read_layer(spark, env, "bronze", WHO_DAILY.bronze_table).count() == 4
    assert _same_as_a_rebuild(spark, env, _all(who[0], who[2]), hist)
    drop_environment(spark, env)
    assert read_versioned(spark, env, *GOLDEN) is None
    sj.stream_layers(spark, folders, env)
    assert _same_as_a_rebuild(spark, env, _all(*who), hist)
    assert _same_as_a_rebuild(spark, other, _all(*who[:2]), hist)
