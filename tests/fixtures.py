"""Small hand-made feeds with a hand-worked golden result.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.presets import HIST_SERIES, WHO_DAILY

T0 = dt.datetime(2025, 2, 1, 12, 0, 0)

# Date_reported, Country_code, Country, WHO_region, New_cases, Cumulative_cases, New_deaths, Cumulative_deaths
WHO_ROWS = [
    ("2024-01-10", "US", "United States of America", "AMR", 100, 100, 1, 1),
    ("2024-01-20", "US", "United States of America", "AMR", -20, 80, 1, 2),
    ("2024-02-05", "US", "United States of America", "AMR", None, 80, 0, 2),
    ("2024-02-05", "CI", "Côte d'Ivoire", "AFR", 10, 10, 1, 1),
    ("2024-02-05", "CI", "Côte d'Ivoire", "AFR", 10, 10, 1, 1),
    ("2024-02-05", "GW", "Guinea-Bissau", "AFR", 0, 0, 0, 0),
    ("2024-02-05", "KR", "Korea, Republic of", "WPR", 40, 40, 2, 2),
    ("2024-02-05", "NA", "Namibia", "AFR", 8, 8, 2, 2),
    ("2024-02-05", "XX", None, "OTHER", 5, 5, 0, 0),
    ("2025-01-05", "US", "United States of America", "AMR", 120, 200, 2, 4),
]

# location, date, total_cases, new_cases, total_deaths, new_deaths, population
HIST_ROWS = [
    (" united states ", "2024-01-10", 90, 90, 3, 3, 1000000),
    ("United States", "2024-01-20", 95, 5, 3, 0, 3000000),
    ("United States", "2024-02-05", 125, 30, 7, 4, 2000000),
    ("Ivory Coast", "2024-02-05", 12, 12, 1, 1, 500000),
    ("Guinea-Bissau", "2024-02-05", 3, 3, 1, 1, 250000),
    ("South Korea", "2024-02-05", 41, 41, 2, 2, 0),
    ("World", "2024-02-05", 400, 400, 16, 16, 4000000),
    (None, "2024-02-05", 6, 6, 3, 3, 1000000),
    ("United States", "2025-01-05", 210, 85, 9, 2, 2000000),
    ("Guinea-Bissau", "2025-02-05", 0, 0, 0, 0, 250000),
]

GOLDEN = [
    ("UNITED STATES", "2024-01", "WHO+HISTORICAL", 80, 2, 100, 2, 2000000.0, 50.0, 1.0, 0.02),
    ("UNITED STATES", "2024-02", "WHO+HISTORICAL", 30, 0, 80, 2, 2000000.0, 40.0, 1.0, 0.025),
    ("UNITED STATES", "2025-01", "WHO+HISTORICAL", 120, 2, 200, 4, 2000000.0, 100.0, 2.0, 0.02),
    ("IVORY COAST", "2024-02", "WHO+HISTORICAL", 20, 2, 10, 1, 500000.0, 20.0, 2.0, 0.1),
    ("GUINEA-BISSAU", "2024-02", "WHO+HISTORICAL", 0, 0, 0, 0, 250000.0, 0.0, 0.0, None),
    ("GUINEA-BISSAU", "2025-02", "HISTORICAL", 0, 0, 0, 0, 250000.0, 0.0, 0.0, None),
    ("SOUTH KOREA", "2024-02", "WHO+HISTORICAL", 40, 2, 40, 2, 0.0, None, None, 0.05),
    ("NAMIBIA", "2024-02", "WHO", 8, 2, 8, 2, None, None, None, 0.25),
    ("WORLD", "2024-02", "HISTORICAL", 400, 16, 400, 16, 4000000.0, 100.0, 4.0, 0.04),
    (None, "2024-02", "WHO", 5, 0, 5, 0, None, None, None, 0.0),
    (None, "2024-02", "HISTORICAL", 6, 3, 6, 3, 1000000.0, 6.0, 3.0, 0.5),
]


def who_lines(spark: SparkSession, rows=WHO_ROWS, source_file="raw/who_daily/fixture_1.csv",
              received_at=T0) -> DataFrame:
    data = [r + (source_file, received_at) for r in rows]
    return spark.createDataFrame(data, WHO_DAILY.lines_schema)


def hist_lines(spark: SparkSession, rows=HIST_ROWS, source_file="raw/hist_series/fixture_1.csv",
               received_at=T0) -> DataFrame:
    full = []
    for loc, d, tc, nc, td, nd, pop in rows:
        day = dt.date.fromisoformat(d)
        full.append(("XXX", "Somewhere", loc, day, tc, nc, td, nd, None, None, None, pop,
                     None, None, None, None, None, None, None, source_file, received_at))
    return spark.createDataFrame(full, HIST_SERIES.lines_schema)


def approx_rows(rows, ndigits=9):
    out = []
    for r in rows:
        out.append(tuple(round(v, ndigits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
