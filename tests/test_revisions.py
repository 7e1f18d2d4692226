"""Revised deliveries, restated figures and withdrawn files, on hand-worked rows."""

import datetime as dt
import tempfile

from tidewater.operators import entities, timeseries
from tidewater.plans import incremental, layers, revisions
from tidewater.plans.incremental import land_new_files, landed_files
from tidewater.presets import HIST_SERIES, WHO_DAILY
from tidewater.sources.tables import Environment, find_version
from tests.fixtures import hist_lines, who_lines


def _line(new, total, name="Peru", day="2024-01-10"):
    return (day, "PE", name, "AMR", new, total, 0, 0)


def _delivery(spark, month, *rows):
    return who_lines(spark, list(rows), f"f{month}.csv", dt.datetime(2024, month, 15))


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_versions_of_a_day_do_not_depend_on_the_order_of_deliveries(spark):
    first, same, other = _delivery(spark, 2, _line(5, 5)), _delivery(spark, 4, _line(5, 5)), _delivery(spark, 3, _line(7, 7), _line(7, None))
    at = [dt.datetime(2024, month, 15) for month in (2, 3, 4)]
    want = [(at[0], at[1], 5), (at[1], at[2], 7), (at[2], None, 5)]
    for n, order in enumerate(([first, other, same], [same, first, other, first])):
        env = Environment(tempfile.mkdtemp(prefix="tw-root-"), f"history{n}")
        for lines in order:
            got = revisions.merge_history(spark, lines, env)
        assert _rows(got, "valid_from", "valid_to", "New_cases") == want


def test_only_the_last_delivery_of_a_day_counts(spark):
    lines = _delivery(spark, 2, _line(5, 5), _line(9, 9, day="2024-01-11")).unionByName(_delivery(spark, 3, _line(3, None), _line(3, None)))
    days = revisions.latest_days(lines, WHO_DAILY)
    assert _rows(days, "WHO__New_cases", "WHO__Cumulative_cases") == [(3, None), (9, 9)]


def test_restatements_list_new_and_changed_months_per_refresh(spark):
    who = _delivery(spark, 2, _line(5, 5)).unionByName(_delivery(spark, 3, _line(0, 5))).unionByName(_delivery(spark, 4, _line(2, 7)))
    hist = hist_lines(spark, [("Peru", "2024-01-10", 9, 9, 0, 0, 10)], received_at=dt.datetime(2024, 4, 20))
    log = revisions.restatements({"who_daily": who, "hist_series": hist})
    assert _rows(log, "refresh_month", "change", "data_sources", "final_new_cases", "previous_new_cases") == [
        ("2024-02", "added", "WHO", 5, None), ("2024-04", "changed", "WHO+HISTORICAL", 7, 5)]


def test_a_month_logged_half_way_is_completed_later(spark):
    env, hist = Environment(tempfile.mkdtemp(prefix="tw-root-"), "restated"), hist_lines(spark, [])
    early = _delivery(spark, 2, _line(5, 5)).unionByName(_delivery(spark, 3, _line(2, 7)))
    late = who_lines(spark, [_line(4, 11), _line(1, 1, "Chile")], "f3b.csv", dt.datetime(2024, 3, 28))
    revisions.extend_log(spark, {"who_daily": early, "hist_series": hist}, env)
    log = revisions.extend_log(spark, {"who_daily": early.unionByName(late), "hist_series": hist}, env)
    assert _rows(log, "refresh_month", "country_norm", "change", "final_new_cases", "previous_new_cases") == [
        ("2024-02", "PERU", "added", 5, None), ("2024-03", "CHILE", "added", 1, None), ("2024-03", "PERU", "changed", 11, 5)]


def test_withdrawn_files_leave_all_layers(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), "withdrawn")
    who = _delivery(spark, 2, _line(5, 5)).unionByName(_delivery(spark, 3, _line(2, 7), _line(1, 1, "Chile")))
    layers.refresh(spark, {"who_daily": who, "hist_series": hist_lines(spark, [])}, env)
    files = spark.createDataFrame([("who_daily", "f3.csv")], "feed string, source_file string")
    changed = revisions.withdraw(spark, files, env)
    assert _rows(changed, "country_norm", "change", "cases_before", "cases_after") == [("CHILE", "removed", 1, None), ("PERU", "changed", 7, 5)]
    bronze = layers.read_bronze(spark, env, WHO_DAILY)
    assert bronze.count() == 1 and dict(bronze.dtypes)["_ingested_at"] == "timestamp"
    assert revisions.withdraw(spark, files, env).count() == 0
    assert _rows(landed_files(spark, env, WHO_DAILY), "source_file", "withdrawn") == [("f2.csv", False), ("f3.csv", True)]
    land_new_files(spark, who, WHO_DAILY, env)
    assert layers.read_bronze(spark, env, WHO_DAILY).count() == 1  # a withdrawn file doesn't come back


def test_deliveries_to_withdraw_are_looked_up_once(spark):
    env, looked_up = Environment(tempfile.mkdtemp(prefix="tw-root-"), "lookedup"), spark.sparkContext.accumulator(0)
    who, hist = _delivery(spark, 2, _line(5, 5)).unionByName(_delivery(spark, 3, _line(2, 7))), hist_lines(spark, source_file="h1")
    layers.refresh(spark, {"who_daily": who, "hist_series": hist}, env)

    def noted(batches):
        for batch in batches:
            looked_up.add(batch.num_rows)
            yield batch

    # one delivery is named twice, and one never came
    rows = [("who_daily", "f3.csv"), ("who_daily", "f3.csv"), ("hist_series", "h1"), ("hist_series", "h2"), (None, None)]
    files = spark.createDataFrame(rows, "feed string, source_file string")
    revisions.withdraw(spark, files.mapInArrow(noted, files.schema), env)
    assert looked_up.value == len(rows)
    assert _rows(layers.read_bronze(spark, env, WHO_DAILY), "_source_file") == [("f2.csv",)]
    assert layers.read_bronze(spark, env, HIST_SERIES).count() == 0


def test_lines_are_not_shuffled_to_withdraw_a_few_files(spark, monkeypatch):
    plans, publish = [], incremental.publish
    monkeypatch.setattr(incremental, "publish", lambda rows, *to, **how: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or publish(rows, *to, **how))
    lines = _delivery(spark, 2, _line(5, 5), _line(5, 5)).unionByName(_delivery(spark, 3, _line(2, 7), _line(None, None, None)))
    for most, shuffled in ((incremental._BROADCAST_FILES, False), (0, True)):
        monkeypatch.setattr(incremental, "_BROADCAST_FILES", most)
        env = Environment(tempfile.mkdtemp(prefix="tw-root-"), f"inplace{most}")
        layers.ingest(lines, WHO_DAILY, env)
        incremental.remove_files(spark, spark.createDataFrame([("f3.csv",)], "source_file string"), WHO_DAILY, env)
        assert _rows(layers.read_bronze(spark, env, WHO_DAILY), "New_cases", "_source_file") == [(5, "f2.csv")] * 2
        assert ("Exchange hashpartitioning" in plans[-1]) == shuffled


def test_alias_conflicts_need_two_targets(spark):
    day = dt.date(2024, 1, 1)
    entries = [(1, "Perú", "PERU", "curated", day), (2, " peru ", "Peru", "analyst", day), (3, "Chili", "CHILE", "curated", day),
               (4, "CHILI", "CHINA", "matcher", day), (5, "Chili", "chile", "curated", day)]
    got = entities.alias_conflicts(spark.createDataFrame(entries, "alias_id long, alias_name string, canonical_name string, origin string, added_on date"))
    assert _rows(got, "alias_key", "target", "entries", "in_force") == [("CHILI", "CHILE", 2, True), ("CHILI", "CHINA", 1, False)]


def test_waves_end_at_low_and_missing_weeks(spark):
    monday = dt.date(2024, 1, 1)
    weeks = [("PERU", monday + dt.timedelta(7 * n), cases) for n, cases in ((0, 1), (1, 9), (2, 9), (3, 0), (4, 8), (6, 8), (7, None))]
    flat = [("CHILE", monday + dt.timedelta(7 * n), 3) for n in range(3)]
    got = timeseries.waves(spark.createDataFrame(weeks + flat, "country_norm string, week_start date, new_cases long"))
    at = [monday + dt.timedelta(7 * n) for n in range(7)]
    found = got.select("start_week", "end_week", "weeks", "new_cases", "peak_week").orderBy("start_week").collect()
    assert [tuple(r) for r in found] == [(at[1], at[2], 2, 18, at[1]), (at[4], at[4], 1, 8, at[4]), (at[6], at[6], 1, 8, at[6])]


def test_a_later_delivery_rewrites_only_its_months_history(spark):
    env = Environment(tempfile.mkdtemp(prefix="tw-root-"), "months")
    first = _delivery(spark, 2, _line(5, 5), _line(6, 6, day="2024-02-01"))
    revisions.merge_history(spark, first, env)
    before = find_version(spark, env, "silver", "who_revision_history").parts
    revisions.merge_history(spark, first.unionByName(_delivery(spark, 3, _line(9, 9, day="2024-02-01"))), env)
    after = find_version(spark, env, "silver", "who_revision_history").parts
    assert {k for k in after if after[k] != before[k]} == {"2024-02"}
