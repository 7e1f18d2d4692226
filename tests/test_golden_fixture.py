from pyspark.sql import functions as F

from tidewater.plans import layers, reports
from tests.fixtures import GOLDEN, approx_rows, hist_lines, who_lines


def _golden(spark):
    return layers.golden({"who_daily": who_lines(spark), "hist_series": hist_lines(spark)})


def test_golden_matches_hand_worked_rows(spark):
    g = _golden(spark)
    assert g.columns == [
        "country_norm", "year_month", "data_sources", "final_new_cases", "final_new_deaths",
        "final_cumulative_cases", "final_cumulative_deaths", "population", "cases_per_million",
        "deaths_per_million", "case_fatality_rate"]
    assert approx_rows(g.collect()) == approx_rows(GOLDEN)


def test_kpis(spark):
    g = _golden(spark)
    assert reports.total(g, "final_new_cases", "total_cases").first()[0] == 709
    assert reports.total(g, "final_new_deaths", "total_deaths").first()[0] == 29
    assert abs(reports.mean(g, "case_fatality_rate", "avg_cfr").first()[0] - 1.005 / 9) < 1e-12


def test_top_cases_uses_latest_positive_named_month(spark):
    rows = reports.top_cases(_golden(spark)).collect()
    assert [tuple(r) for r in rows] == [("UNITED STATES", 100.0)]


def test_deaths_rankings(spark):
    g = _golden(spark)
    top = [tuple(r) for r in reports.top_deaths(g, "2024").collect()]
    assert top == [("World", 4.0), (None, 3.0), ("Ivory Coast", 2.0), ("United States", 1.0),
                   ("Guinea-bissau", 0.0)]
    by_country = {r[0]: r[1] for r in reports.deaths_by_country(g, "2024").collect()}
    assert by_country == {"World": 4.0, None: 3.0, "Ivory Coast": 2.0, "United States": 1.0,
                          "Guinea-bissau": 0.0}


def test_yearly_peak(spark):
    rows = {(r[0], r[1]): r[2] for r in reports.yearly_peak(_golden(spark)).collect()}
    assert rows == {("WORLD", "2024"): 400, ("UNITED STATES", "2024"): 100,
                    ("SOUTH KOREA", "2024"): 40, ("IVORY COAST", "2024"): 10,
                    ("NAMIBIA", "2024"): 8, (None, "2024"): 6, ("GUINEA-BISSAU", "2024"): 0}


def test_summary_with_year_keeps_rows(spark):
    g = _golden(spark)
    y = reports.with_year(g)
    assert y.count() == g.count()
    assert set(r[0] for r in y.select("year").distinct().collect()) == {"2024", "2025"}


def test_no_rows_when_no_eligible_month(spark):
    g = _golden(spark).where(F.col("year_month") < "2024")
    assert reports.top_cases(g).count() == 0
    assert reports.deaths_snapshot(g, "2024").count() == 0
