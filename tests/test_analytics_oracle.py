import os

import pytest

from tidewater.plans import analytics as an
from tidewater.plans import jobs_sql as q
from tests.oracle import assert_same

CASES = [
    ("normalize_place_names", an.normalize_place_names, q.NORMALIZE_PLACE_NAMES_SQL),
    ("normalize_with_alias_table", an.normalize_with_alias_table, q.NORMALIZE_WITH_ALIAS_TABLE_SQL),
    ("single_feed_places", an.single_feed_places, q.SINGLE_FEED_PLACES_SQL),
    ("place_code_conflicts", an.place_code_conflicts, q.PLACE_CODE_CONFLICTS_SQL),
    ("who_monthly_rollup", an.who_monthly_rollup, q.WHO_MONTHLY_ROLLUP_SQL),
    ("hist_monthly_rollup", an.hist_monthly_rollup, q.HIST_MONTHLY_ROLLUP_SQL),
    ("weekly_rollup", an.weekly_rollup, q.WEEKLY_ROLLUP_SQL),
    ("region_monthly_totals", an.region_monthly_totals, q.REGION_MONTHLY_TOTALS_SQL),
    ("continent_monthly_totals", an.continent_monthly_totals, q.CONTINENT_MONTHLY_TOTALS_SQL),
    ("world_vs_sum_of_places", an.world_vs_sum_of_places, q.WORLD_VS_SUM_OF_PLACES_SQL),
    ("testing_monthly", an.testing_monthly, q.TESTING_MONTHLY_SQL),
    ("hospital_load_monthly", an.hospital_load_monthly, q.HOSPITAL_LOAD_MONTHLY_SQL),
    ("population_shifts", an.population_shifts, q.POPULATION_SHIFTS_SQL),
    ("stringency_growth_correlation", an.stringency_growth_correlation, q.STRINGENCY_GROWTH_CORRELATION_SQL),
    ("reproduction_rate_percentiles", an.reproduction_rate_percentiles, q.REPRODUCTION_RATE_PERCENTILES_SQL),
    ("cumulative_regressions", an.cumulative_regressions, q.CUMULATIVE_REGRESSIONS_SQL),
    ("rolling_7day_new_cases", an.rolling_7day_new_cases, q.ROLLING_7DAY_NEW_CASES_SQL),
    ("smoothed_vs_recomputed", an.smoothed_vs_recomputed, q.SMOOTHED_VS_RECOMPUTED_SQL),
    ("flow_cumulative_drift", an.flow_cumulative_drift, q.FLOW_CUMULATIVE_DRIFT_SQL),
    ("conflicting_day_reports", an.conflicting_day_reports, q.CONFLICTING_DAY_REPORTS_SQL),
    ("feed_overlap_by_month", an.feed_overlap_by_month, q.FEED_OVERLAP_BY_MONTH_SQL),
    ("precedence_source_mix", an.precedence_source_mix, q.PRECEDENCE_SOURCE_MIX_SQL),
    ("feed_disagreement", an.feed_disagreement, q.FEED_DISAGREEMENT_SQL),
    ("first_reported_month", an.first_reported_month, q.FIRST_REPORTED_MONTH_SQL),
    ("month_over_month_growth", an.month_over_month_growth, q.MONTH_OVER_MONTH_GROWTH_SQL),
    ("monthly_rank_cases_per_million", an.monthly_rank_cases_per_million, q.MONTHLY_RANK_CASES_PER_MILLION_SQL),
    ("peak_month_per_place", an.peak_month_per_place, q.PEAK_MONTH_PER_PLACE_SQL),
    ("reporting_gaps", an.reporting_gaps, q.REPORTING_GAPS_SQL),
    ("kpi_places_only", an.kpi_places_only, q.KPI_PLACES_ONLY_SQL),
    ("golden_file_lineage", an.golden_file_lineage, q.GOLDEN_FILE_LINEAGE_SQL),
    ("as_of_golden", an.as_of_golden, q.AS_OF_GOLDEN_SQL),
    ("golden_change_report", an.golden_change_report, q.GOLDEN_CHANGE_REPORT_SQL),
    ("duplicate_line_report", an.duplicate_line_report, q.DUPLICATE_LINE_REPORT_SQL),
    ("manifest_reconciliation", an.manifest_reconciliation, q.MANIFEST_RECONCILIATION_SQL),
    ("header_order_check", an.header_order_check, q.HEADER_ORDER_CHECK_SQL),
    ("reporting_lag_profile", an.reporting_lag_profile, q.REPORTING_LAG_PROFILE_SQL),
    ("heavy_hitter_reporters", an.heavy_hitter_reporters, q.HEAVY_HITTER_REPORTERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)
