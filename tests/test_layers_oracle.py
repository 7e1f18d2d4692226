import os

import pytest

from tidewater.plans import jobs, jobs_sql
from tests.oracle import assert_same

GOLDEN_QUERIES = [
    ("summary_with_year", jobs.summary_with_year, jobs_sql.SUMMARY_WITH_YEAR_SQL),
    ("kpi_total_cases", jobs.kpi_total_cases, jobs_sql.KPI_TOTAL_CASES_SQL),
    ("kpi_total_deaths", jobs.kpi_total_deaths, jobs_sql.KPI_TOTAL_DEATHS_SQL),
    ("kpi_avg_case_fatality", jobs.kpi_avg_case_fatality, jobs_sql.KPI_AVG_CASE_FATALITY_SQL),
    ("deaths_map_2024", jobs.deaths_map_2024, jobs_sql.DEATHS_MAP_2024_SQL),
    ("yearly_peak", jobs.yearly_peak_cumulative_cases, jobs_sql.YEARLY_PEAK_CUMULATIVE_CASES_SQL),
    ("deaths_by_country", jobs.deaths_by_country_2024, jobs_sql.DEATHS_BY_COUNTRY_2024_SQL),
    ("unmatched_map_names", jobs.unmatched_map_names, jobs_sql.UNMATCHED_MAP_NAMES_SQL),
    ("top10_cases", jobs.top10_cases_per_million, jobs_sql.TOP10_CASES_PER_MILLION_SQL),
    ("top10_deaths", jobs.top10_deaths_per_million_2024, jobs_sql.TOP10_DEATHS_PER_MILLION_2024_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


def test_silver_matches_reference(spark, data_dir):
    assert_same(jobs.silver(spark, data_dir), data_dir, jobs_sql.BUILD_COVID_UNIFIED_SQL)


def test_golden_matches_reference(spark, data_dir):
    assert_same(jobs.golden(spark, data_dir), data_dir, jobs_sql.BUILD_COVID_SUMMARY_SQL)


@pytest.mark.parametrize("name,job,sql", GOLDEN_QUERIES, ids=[q[0] for q in GOLDEN_QUERIES])
def test_report_matches_reference(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)
