import math
import os

import pytest

from tidewater.plans import analytics, jobs, jobs_sql
from tests.oracle import duck


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_distinct_places_within_tolerance(spark, data_dir):
    got = {r[0]: r[1] for r in analytics.approx_distinct_places_per_month(spark, data_dir).collect()}
    _, exact = duck(data_dir, jobs_sql.APPROX_DISTINCT_PLACES_PER_MONTH_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    for month, n in exact.items():
        tol = 1 if n < 20 else 0.05 * n
        assert abs(got[month] - n) <= tol, (month, got[month], n)


def test_cfr_percentiles_rank_error(spark, data_dir):
    row = analytics.approx_cfr_percentiles(spark, data_dir).first()
    values = sorted(r[0] for r in jobs.golden(spark, data_dir).select("case_fatality_rate").collect()
                    if r[0] is not None)
    n = len(values)
    for q, v in zip((0.5, 0.9, 0.99), row):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, data_dir):
    got = {r[0]: r[1] for r in analytics.heavy_hitter_reporters(spark, data_dir).collect()}
    _, exact = duck(data_dir, jobs_sql.HEAVY_HITTER_REPORTERS_SQL)
    assert got == dict(exact)


def test_sample_is_reproducible_and_near_rate(spark, data_dir):
    a = analytics.sample_lines_by_region(spark, data_dir, 0.05, seed=7)
    b = analytics.sample_lines_by_region(spark, data_dir, 0.05, seed=7)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    full = spark.read.parquet(os.path.join(data_dir, "who_daily.parquet"))
    per_region = {r[0]: r[1] for r in full.groupBy("WHO_region").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("WHO_region").count().collect()}
    for region, n in per_region.items():
        k, f = kept.get(region, 0), 0.05
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, (region, k, n)
    # a sub-multiset of the input
    counts = {}
    for r in map(tuple, full.collect()):
        counts[r] = counts.get(r, 0) + 1
    for r in ra:
        counts[r] -= 1
        assert counts[r] >= 0
