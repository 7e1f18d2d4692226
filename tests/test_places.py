"""Names, series and rejected values against plain versions, on rows made up here."""

import csv
import datetime as dt
import itertools
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.operators import timeseries
from tidewater.plans import layers, places, table_jobs
from tidewater.plans.analytics import complete_daily_series, stringency_growth_correlation
from tidewater.presets import WHO_DAILY
from tidewater.sources.tables import Environment, read_layer, read_versioned
from tidewater.streaming.rankings import stream_top_changes
from tests.fixtures import approx_rows, hist_lines, who_lines


def _grams(name):
    padded = f" {name} "
    return {padded[i:i + 3] for i in range(len(name))} if name else set()


def _similarity(a, b):
    either = _grams(a) | _grams(b)
    return len(_grams(a) & _grams(b)) / len(either) if either else 0


def test_map_suggestions_rank_all_similar_shapes(spark):
    shapes = [(1, "Congo"), (2, "Congo (Kinshasa)"), (3, "Congos"), (4, "Peru"), (5, None), (6, "congos ")]
    found = places.map_suggestions(spark.createDataFrame([("CONGOX",), ("PERU",), (None,), ("ZZZ",)], "country_norm string"),
                                   spark.createDataFrame(shapes, "shape_id long, name_en string"), 0.3)
    got = sorted(((r["shape_id"], r["rank"]) for r in found.collect()))
    order = sorted((-_similarity("CONGOX", n.strip().upper()), i) for i, n in shapes if n and _similarity("CONGOX", n.strip().upper()) >= 0.3)
    assert got == sorted((i, 1 + sum(other < s for other, _ in order)) for s, i in order) and {i for i, _ in got} >= {1, 3, 6}


ALIASES = "alias_id long, alias_name string, canonical_name string, origin string, added_on date"


def test_aliases_join_places_of_both_feeds(spark):
    day = dt.date(2024, 1, 1)
    who = who_lines(spark, [("2024-01-10", "", n, "", c, c, 0, 0) for n, c in (("Peru", 1), ("Perú ", 2), ("Birou", 4), ("Chile", 8), (None, 16))])
    hist = hist_lines(spark, [("Pirua", "2024-01-10", 9, 9, 0, 0, 100), ("Peru", "2024-01-11", 9, 9, 0, 0, 300)])
    aliases = spark.createDataFrame([(1, "birou", "Pirua", "curated", day), (2, "PIRUA", "peru", "curated", day)], ALIASES)
    got = {r["country_norm"]: r for r in places.merged_golden({"who_daily": who, "hist_series": hist}, aliases).collect()}
    peru = got["PERU"]
    assert (peru["final_new_cases"], peru["population"], peru["data_sources"], peru["names"]) == (7, 200.0, "WHO+HISTORICAL", 3)
    assert (got["CHILE"]["names"], got[None]["names"], got[None]["final_new_cases"]) == (1, 0, 16)
    # without aliases that join anything, the rows are those of the usual golden table
    plain = spark.createDataFrame([(1, "United States of America", "United States", "curated", day)], ALIASES)
    lines = {"who_daily": who, "hist_series": hist}
    assert approx_rows(places.merged_golden(lines, plain).drop("names").collect()) == approx_rows(layers.golden(lines).collect())


def test_place_records(spark):
    who = who_lines(spark, [("", c, n, r, 0, 0, 0, 0) for n, c, r in (
        ("Peru", "PE", "AMR"), ("PERU", "PE", None), ("Perú", "XX", "EUR"), ("Perú", "XX", "EUR"), ("Viet Nam", None, None), (None, "ZZ", "AFR"))])
    hist = hist_lines(spark, [("peru", "2024-01-10", 0, 0, 0, 0, 5), ("Peru", "2024-01-11", 0, 0, 0, 0, 7), (" PERU", "2024-01-11", 0, 0, 0, 0, 9),
                              ("Peru", "2024-01-12", 0, 0, 0, 0, 0), ("World", "2024-01-12", 0, 0, 0, 0, None)])
    hist = hist.withColumn("iso_code", F.when(F.col("location") == "World", "AGG_W").otherwise("PER")).withColumn(
        "continent", F.when(F.col("location") != "World", "South America"))
    shapes = spark.createDataFrame([(9, "Perú"), (4, "Peru"), (5, "Vietnam"), (6, None)], "shape_id long, name_en string")
    got = {r["country_norm"]: tuple(r)[1:] for r in places.place_records(who, hist, shapes).collect()}
    assert got == {
        "PERU": ("PE", "EUR", "PER", "South America", 9, False, [" PERU", "PERU", "Peru", "Perú", "peru"], [4, 9]),
        "VIETNAM": (None, None, None, None, None, False, ["Viet Nam"], [5]),
        "WORLD": (None, None, "AGG_W", None, None, True, ["World"], [])}


def test_days_between_known_totals_lie_on_a_line(spark):
    folder = tempfile.mkdtemp(prefix="tw-series-")
    first, second = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    rows = who_lines(spark, [("2024-01-01", "", "Peru", "", 0, 10, 0, 0), ("2024-01-03", "", "Peru", "", 0, 99, 0, 0), ("2024-01-05", "", "Peru", "", 0, 30, 0, 0),
                             ("2024-01-05", "", "Peru", "", 0, 20, 0, 0), ("2024-01-06", "", "Peru", "", 0, 24, 0, 0), ("x", "", "Peru", "", 0, 5, 0, 0)], "a", first)
    rows = rows.unionByName(who_lines(spark, [("2024-01-03", "", "Peru", "", 0, None, 0, 0), ("2024-01-07", "", "Chile", "", 0, None, 0, 0)], "b", second))
    rows.write.parquet(f"{folder}/who_daily.parquet")
    got = [tuple(r)[1:] for r in complete_daily_series(spark, folder).orderBy("day").collect()]
    day = lambda n: dt.date(2024, 1, n)
    assert got == [(day(1), 10.0, None, True), (day(2), 15.0, 5.0, False), (day(3), 20.0, 5.0, False), (day(4), 25.0, 5.0, False),
                   (day(5), 30.0, 5.0, True), (day(6), 24.0, -6.0, True)]


def test_constant_series_have_no_correlation(spark):
    folder = tempfile.mkdtemp(prefix="tw-corr-")
    rows = [(place, f"2024-0{m}-10", 0, cases, 0, 0, index) for place, series in (("Peru", [(5, 1), (5, 2), (5, 3)]), ("Chile", [(5, 7), (6, 7), (7, 7)]), (
        "Mali", [(5, 1), (6, 3), (7, 2)])) for m, (index, cases) in enumerate(series, 1)]
    hist_lines(spark, rows).withColumn("stringency_index", F.col("population").cast("double")).write.parquet(f"{folder}/hist_series.parquet")
    got = {r["country_norm"]: (r["months"], r["correlation"] and round(r["correlation"], 9)) for r in stringency_growth_correlation(spark, folder).collect()}
    assert got == {"PERU": (3, None), "CHILE": (3, None), "MALI": (3, 0.5)}


def _plain_nowcast(rows, last):
    """Straight from the definition; months are whole numbers."""
    out = {}
    for region in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == region]
        used = [r for r in mine if r[2] <= last]
        count = lambda m, d: sum(c or 0 for _, month, at, c in used if month == m and max(at - month, 0) <= d)
        months = {r[1] for r in used if r[1] <= last}
        for m in months:
            estimate = reported = sum(c or 0 for _, month, _, c in used if month == m)
            for d in range(last - m + 1, 30):
                old = [k for k in months if last - k >= d]
                base = sum(count(k, d - 1) for k in old)
                estimate *= sum(count(k, d) for k in old) / base if base > 0 else 1
            out[region, m] = reported, round(estimate, 6), sum(c or 0 for _, month, _, c in mine if month == m)
    return out


def test_nowcast_equals_its_definition(spark):
    pick = random.Random(5)
    rows = [(pick.choice(["EUR", "AMR", None]), m := pick.randrange(12), m + pick.choice([-1, 0, 0, 1, 1, 2, 5]), pick.choice([None, 3, 10, 40, -2])) for _ in range(400)]
    day = lambda m: dt.date(2024 + m // 12, m % 12 + 1, 15)
    lines = spark.createDataFrame([(r, day(m), dt.datetime.combine(day(at), dt.time()), c) for r, m, at, c in rows], "region string, day date, received_at timestamp, New_cases long")
    got = {(r["region"], int(r["year_month"][5:]) - 1 + 12 * (int(r["year_month"][:4]) - 2024)): (r["reported"], round(r["estimate"], 6), r["settled"])
           for r in timeseries.nowcast(lines, dt.datetime(2024, 9, 1)).collect()}
    assert got == _plain_nowcast(rows, 7)


def test_rejected_values_stay_beside_their_line(spark):
    folder, root = tempfile.mkdtemp(prefix="tw-csv-"), tempfile.mkdtemp(prefix="tw-root-")
    rows = [("2024-01-10", "PE", "Peru", "AMR", "12x", "1,000", "-5", ""), ("2024-02-30", "PE", "Peru", "AMR", "12x", "+5", "1.5", " 7"),
            ("", "PE", "Peru", "AMR", "9" * 30, "5", "5", "5"), ("20240110", "PE", 'a "q", b', "AMR", "0", "0", "0", "0")]
    with open(os.path.join(folder, "a.csv"), "w", newline="") as file:
        csv.writer(file).writerows([WHO_DAILY.column_names, *rows])
    got = {(r["column_name"], r["raw_value"]): r["lines"] for r in table_jobs.rejected_csv_values(spark, folder, root, "typed").collect()}
    assert got == {("New_cases", "12x"): 2, ("Cumulative_cases", "1,000"): 1, ("Date_reported", "2024-02-30"): 1, ("Cumulative_cases", "+5"): 1,
                   ("New_deaths", "1.5"): 1, ("Cumulative_deaths", " 7"): 1, ("New_cases", "9" * 30): 1, ("Date_reported", "20240110"): 1}
    landed = read_layer(spark, Environment(root, "typed"), "bronze", "who_daily_typed")
    assert landed.count() == 4 and landed.where("New_deaths = -5 AND Date_reported = DATE'2024-01-10'").count() == 1


def _plain_log(arrivals, places_kept):
    totals, top, log = defaultdict(dict), defaultdict(set), set()
    for at, rows in arrivals:
        for month, place, cases in rows:
            if cases is not None:
                totals[month][place] = totals[month].get(place, 0) + cases
        for month in {m for m, _, _ in rows}:
            now = set(sorted(totals[month], key=lambda p: (-totals[month][p], p))[:places_kept])
            log |= {(month, p, at, "entered", totals[month][p]) for p in now - top[month]} | {(month, p, at, "left", totals[month][p]) for p in top[month] - now}
            top[month] = now
    return log


def test_top_places_follow_late_lines(spark):
    pick, root = random.Random(7), tempfile.mkdtemp(prefix="tw-top-")
    arrivals = [(dt.datetime(2024, 6, n + 1), [(f"2024-0{pick.randrange(1, 4)}", pick.choice("ABCDEF"), pick.choice([None, 1, 5, 9, -4])) for _ in range(12)]) for n in range(6)]
    for start in (0, 3):  # stopped and started again half-way
        for n, (at, rows) in enumerate(arrivals[start:start + 3], start):
            lines = who_lines(spark, [(f"{m}-10", "", p, "", c, 0, 0, 0) for m, p, c in rows], f"f{n}", at)
            lines.coalesce(1).write.parquet(os.path.join(root, "in", f"d{n}"))
        stream_top_changes(spark, os.path.join(root, "in"), Environment(root, "top"), places=2, files_per_trigger=2)
    log = read_versioned(spark, Environment(root, "top"), "golden", "top_change_log")
    assert {tuple(r) for r in log.collect()} == _plain_log(arrivals, 2)
