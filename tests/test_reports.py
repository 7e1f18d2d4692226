"""Dashboard, map and table jobs on the hand-made feeds and a few worked rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.plans import jobs, layers, reports, table_jobs
from tidewater.presets import COVID
from tidewater.sources.tables import Environment
from tidewater.streaming import jobs as sj
from tests.fixtures import WHO_ROWS, hist_lines, who_lines


@pytest.fixture(scope="module")
def folder(spark):
    """Both feeds as landed tables."""
    path = tempfile.mkdtemp(prefix="tw-feeds-")
    who_lines(spark).write.parquet(f"{path}/who_daily.parquet")
    hist_lines(spark).write.parquet(f"{path}/hist_series.parquet")
    return path


def test_the_dashboard_equals_its_reports(spark, folder):
    root = tempfile.mkdtemp(prefix="tw-root-")
    g = jobs.refresh_all_layers(spark, folder, root, "drawn")
    got = {}
    for r in jobs.environment_dashboard(spark, "drawn", root).collect():
        got.setdefault(r["widget"], []).append((r["country"], r["year"], r["value"]))
    one = lambda df: [(None, None, float(df.first()[0]))]
    rates = lambda df: [(r[0], None, r[1]) for r in df.collect()]
    want = {
        "total_cases": one(reports.total(g, "final_new_cases", "v")), "total_deaths": one(reports.total(g, "final_new_deaths", "v")),
        "avg_case_fatality": one(reports.mean(g, "case_fatality_rate", "v")), "top_cases": rates(reports.top_cases(g)),
        "top_deaths": rates(reports.top_deaths(g)), "deaths_map": rates(reports.deaths_by_country(g)),
        "cumulative_by_year": [(r[0], r[1], None if r[2] is None else float(r[2])) for r in reports.yearly_peak(g).collect()]}
    assert {w: sorted(rows, key=str) for w, rows in got.items()} == {w: sorted(rows, key=str) for w, rows in want.items()}


def test_the_dashboard_reads_golden_twice_and_then_its_latest_months_only(spark, folder):
    g = layers.golden(jobs.feed_lines(spark, folder)).checkpoint()
    asked = []
    reports.widget_values(g, of_months=lambda months: asked.append(months) or g.where(F.col("year_month").isin(sorted(months)))).collect()
    assert asked == [{"2025-01", "2024-02"}]


def test_dashboard_datasets_are_stored_with_their_row_counts(spark, folder):
    root = tempfile.mkdtemp(prefix="tw-root-")
    got = {r["dataset"]: (r["table_name"], r["rows"]) for r in jobs.dashboard_datasets(spark, folder, root, "sets").collect()}
    golden_rows = layers.golden(jobs.feed_lines(spark, folder)).count()
    assert len(got) == 7 and got["summary"] == ("sets_golden.dashboard_summary", golden_rows) and got["total_cases"][1] == 1
    assert spark.table("sets_golden.dashboard_summary").count() == golden_rows


def test_every_shape_has_its_places_rate_or_none(spark):
    g = spark.createDataFrame([("PERU", "2024-02", 5.0), ("PERU", "2024-01", 9.0), ("CHILE", "2024-01", 7.0), (None, "2024-02", 1.0)],
                              "country_norm string, year_month string, deaths_per_million double")
    shapes = spark.createDataFrame([(1, "Perú", "PER"), (2, "Chile", "CHL"), (3, "Nowhere", None), (4, "PERU ", "PER")], "shape_id long, name_en string, iso_a3 string")
    got = {r["shape_id"]: (r["country_norm"], r["deaths_per_million"]) for r in reports.rates_by_shape(g, shapes, COVID.aliases).collect()}
    assert got == {1: ("PERU", 5.0), 2: ("CHILE", None), 3: (None, None), 4: ("PERU", 5.0)}


BAD = [("31/12/2023", "PE", "Peru", "AMR", 1, 1, 0, 0), ("2024-01-10", "PE", None, "AMR", 1, 1, 0, 0)]


def test_bad_lines_are_quarantined_and_the_rest_passed_on(spark):
    path, root = tempfile.mkdtemp(prefix="tw-feeds-"), tempfile.mkdtemp(prefix="tw-root-")
    lines = who_lines(spark, [*BAD, WHO_ROWS[0], WHO_ROWS[3], WHO_ROWS[3]], "f", dt.datetime(2024, 6, 1))
    lines.write.parquet(f"{path}/who_daily.parquet")
    bad = table_jobs.validate_who_rows(spark, path, root, "checked")
    assert bad.count() == 2 and bad.where("reason IS NULL").count() == 0
    assert spark.table("checked_bronze.who_daily_validated").count() == 3
    copies = table_jobs.dedupe_who_lines(spark, path, root, "checked")
    assert sorted(r["copies"] for r in copies.collect()) == [1, 1, 1, 2]
    env = Environment(root, "streamed")
    for _ in range(2):  # a restart adds nothing
        sj.stream_quarantine(spark, f"{path}/who_daily.parquet", env)
    assert sorted(map(str, sj.current_rows(spark, env, "bronze", "who_daily_quarantine_stream").collect())) == sorted(map(str, bad.collect()))


def test_bad_secondary_lines_are_quarantined(spark):
    path, root = tempfile.mkdtemp(prefix="tw-feeds-"), tempfile.mkdtemp(prefix="tw-root-")
    hist_lines(spark, [("Peru", "2024-01-10", 1, 1, 0, 0, 10), (None, "2024-01-10", 1, 1, 0, 0, 10)]).write.parquet(f"{path}/hist_series.parquet")
    assert [(r["location"], r["reason"] is not None) for r in table_jobs.validate_hist_rows(spark, path, root, "hist").collect()] == [(None, True)]


def test_streamed_days_equal_merged_days(spark):
    root, env = tempfile.mkdtemp(prefix="tw-days-"), Environment(tempfile.mkdtemp(prefix="tw-root-"), "days")
    path = os.path.join(root, "who_daily.parquet")
    for n, cases in enumerate((5, None, 7)):
        who_lines(spark, [("2024-01-10", "PE", "Peru", "AMR", cases, 1, 0, 0), ("2024-02-10", "PE", f"P{n}", "AMR", n, 1, 0, 0)], f"f{n}",
                  dt.datetime(2024, 6, 3 - n)).write.mode("append").parquet(path)
        sj.stream_current(spark, path, env)
    streamed = sj.current_rows(spark, env, "silver", "who_current_by_day")
    merged = table_jobs.current_who_by_day(spark, root, env.root, "merged")
    assert sorted(map(str, streamed.select(*merged.columns).collect())) == sorted(map(str, merged.collect()))
    assert streamed.where("country_norm = 'PERU'").first()["New_cases"] == 5  # from the latest delivery
