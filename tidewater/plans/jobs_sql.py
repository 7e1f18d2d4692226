"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one SELECT over the landed tables registered as views under
their own names (``who_daily``, ``hist_series``, ``feed_files``,
``name_aliases``, ``map_names``).  The test suite runs the Spark job and the
statement side by side and compares the rows.  Shared pieces (name key,
strict day, silver, golden) are written once as CTE text below.
"""

from __future__ import annotations

from tidewater.functions.names import FOLD_FROM, FOLD_TO
from tidewater.presets import COVID, COVID_ALIASES


def fold_sql(col: str) -> str:
    """Trim outer spaces only, upper-case, fold accents."""
    return f"translate(upper(trim({col}, ' ')), '{FOLD_FROM}', '{FOLD_TO}')"


def norm_sql(col: str) -> str:
    """The place-name join key: fold, then one alias lookup."""
    whens = " ".join(
        f"WHEN '{src.replace(chr(39), chr(39) * 2)}' THEN '{dst.replace(chr(39), chr(39) * 2)}'"
        for src, dst in COVID_ALIASES.items())
    return f"(CASE {fold_sql(col)} {whens} ELSE {fold_sql(col)} END)"


def day_sql(col: str) -> str:
    """A real date written exactly yyyy-MM-dd, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)")


def golden_ctes(sfx: str = "", who: str = "who_daily", hist: str = "hist_series") -> list[str]:
    """CTEs who_keyed, hist_keyed, who_months, hist_months, silver, golden
    (each name suffixed with ``sfx``) over the given primary and secondary
    line sources."""
    return [
        f"""who_keyed{sfx} AS (
  SELECT *, {norm_sql('Country')} AS country_norm, {day_sql('Date_reported')} AS day,
         strftime({day_sql('Date_reported')}, '%Y-%m') AS year_month
  FROM {who})""",
        f"""hist_keyed{sfx} AS (
  SELECT *, {norm_sql('location')} AS country_norm, date AS day,
         strftime(date, '%Y-%m') AS year_month
  FROM {hist})""",
        f"""who_months{sfx} AS (
  SELECT country_norm, year_month,
         CAST(SUM(New_cases) AS BIGINT) AS who_new_cases,
         CAST(MAX(Cumulative_cases) AS BIGINT) AS who_cumulative_cases,
         CAST(SUM(New_deaths) AS BIGINT) AS who_new_deaths,
         CAST(MAX(Cumulative_deaths) AS BIGINT) AS who_cumulative_deaths
  FROM who_keyed{sfx} GROUP BY ALL)""",
        f"""hist_months{sfx} AS (
  SELECT country_norm, year_month,
         CAST(SUM(new_cases) AS BIGINT) AS hist_new_cases,
         CAST(MAX(total_cases) AS BIGINT) AS hist_total_cases,
         CAST(SUM(new_deaths) AS BIGINT) AS hist_new_deaths,
         CAST(MAX(total_deaths) AS BIGINT) AS hist_total_deaths,
         AVG(population) AS hist_population
  FROM hist_keyed{sfx} GROUP BY ALL)""",
        f"""silver{sfx} AS (
  SELECT COALESCE(w.country_norm, h.country_norm) AS country_norm,
         COALESCE(w.year_month, h.year_month) AS year_month,
         w.who_new_cases, w.who_cumulative_cases, w.who_new_deaths, w.who_cumulative_deaths,
         h.hist_new_cases, h.hist_total_cases, h.hist_new_deaths, h.hist_total_deaths,
         h.hist_population,
         CASE WHEN w._w AND h._h THEN 'WHO+HISTORICAL' WHEN w._w THEN 'WHO' ELSE 'HISTORICAL' END
           AS data_sources
  FROM (SELECT *, TRUE AS _w FROM who_months{sfx}) w
  FULL OUTER JOIN (SELECT *, TRUE AS _h FROM hist_months{sfx}) h
    ON w.country_norm = h.country_norm AND w.year_month = h.year_month)""",
        f"""golden{sfx} AS (
  SELECT country_norm, year_month, data_sources,
         COALESCE(who_new_cases, hist_new_cases) AS final_new_cases,
         COALESCE(who_new_deaths, hist_new_deaths) AS final_new_deaths,
         COALESCE(who_cumulative_cases, hist_total_cases) AS final_cumulative_cases,
         COALESCE(who_cumulative_deaths, hist_total_deaths) AS final_cumulative_deaths,
         hist_population AS population,
         (COALESCE(who_cumulative_cases, hist_total_cases) / NULLIF(hist_population, 0)) * 1000000
           AS cases_per_million,
         (COALESCE(who_cumulative_deaths, hist_total_deaths) / NULLIF(hist_population, 0)) * 1000000
           AS deaths_per_million,
         CAST(COALESCE(who_cumulative_deaths, hist_total_deaths) AS DOUBLE)
           / NULLIF(COALESCE(who_cumulative_cases, hist_total_cases), 0) AS case_fatality_rate
  FROM silver{sfx})""",
    ]


WHO_KEYED, HIST_KEYED, WHO_MONTHS, HIST_MONTHS, SILVER, GOLDEN = golden_ctes()

GOLDEN_CTES = ",\n".join([WHO_KEYED, HIST_KEYED, WHO_MONTHS, HIST_MONTHS, SILVER, GOLDEN])


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def initcap_sql(col: str) -> str:
    """Lower-case, then capitalise letters at the start or after a space."""
    return (f"(CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(lower({col}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END)")


BUILD_COVID_UNIFIED_SQL = _with(WHO_KEYED, HIST_KEYED, WHO_MONTHS, HIST_MONTHS, SILVER) + \
    "SELECT * FROM silver"

BUILD_COVID_SUMMARY_SQL = "WITH " + GOLDEN_CTES + "\nSELECT * FROM golden"

WHO_MONTHLY_ROLLUP_SQL = _with(WHO_KEYED, WHO_MONTHS) + "SELECT * FROM who_months"

HIST_MONTHLY_ROLLUP_SQL = _with(HIST_KEYED, HIST_MONTHS) + "SELECT * FROM hist_months"

SUMMARY_WITH_YEAR_SQL = "WITH " + GOLDEN_CTES + "\nSELECT *, left(year_month, 4) AS year FROM golden"

KPI_TOTAL_CASES_SQL = "WITH " + GOLDEN_CTES + \
    "\nSELECT CAST(SUM(final_new_cases) AS BIGINT) AS total_cases FROM golden"

KPI_TOTAL_DEATHS_SQL = "WITH " + GOLDEN_CTES + \
    "\nSELECT CAST(SUM(final_new_deaths) AS BIGINT) AS total_deaths FROM golden"

KPI_AVG_CASE_FATALITY_SQL = "WITH " + GOLDEN_CTES + \
    "\nSELECT AVG(case_fatality_rate) AS avg_cfr FROM golden"

TOP10_CASES_PER_MILLION_SQL = "WITH " + GOLDEN_CTES + """
SELECT country_norm, cases_per_million FROM golden
WHERE year_month = (SELECT MAX(year_month) FROM golden
                    WHERE country_norm IS NOT NULL AND cases_per_million > 0)
  AND country_norm IS NOT NULL AND cases_per_million IS NOT NULL
ORDER BY cases_per_million DESC, country_norm ASC NULLS LAST LIMIT 10"""

DEATHS_MAP_2024_SQL = "WITH " + GOLDEN_CTES + f"""
SELECT {initcap_sql('country_norm')} AS country, deaths_per_million FROM golden
WHERE year_month = (SELECT MAX(year_month) FROM golden
                    WHERE year_month LIKE '2024%' AND deaths_per_million IS NOT NULL)
  AND deaths_per_million IS NOT NULL"""

TOP10_DEATHS_PER_MILLION_2024_SQL = "SELECT * FROM (" + DEATHS_MAP_2024_SQL + \
    ") ORDER BY deaths_per_million DESC, country ASC NULLS LAST LIMIT 10"

YEARLY_PEAK_CUMULATIVE_CASES_SQL = "WITH " + GOLDEN_CTES + """
SELECT country_norm, left(year_month, 4) AS year,
       CAST(MAX(final_cumulative_cases) AS BIGINT) AS max_cumulative_cases
FROM golden WHERE year_month IS NOT NULL AND left(year_month, 4) <= '2024'
GROUP BY ALL"""

DEATHS_BY_COUNTRY_2024_SQL = "SELECT country, SUM(deaths_per_million) AS sum_deaths_per_million FROM (" + \
    DEATHS_MAP_2024_SQL + ") GROUP BY country"

UNMATCHED_MAP_NAMES_SQL = "WITH " + GOLDEN_CTES + f"""
SELECT country, COUNT(*) AS golden_rows FROM (
  SELECT {initcap_sql('country_norm')} AS country FROM golden WHERE country_norm IS NOT NULL)
WHERE country NOT IN (SELECT name_en FROM map_names)
GROUP BY country"""

REFRESH_ALL_LAYERS_SQL = BUILD_COVID_SUMMARY_SQL

# --- names ------------------------------------------------------------------

RAW_NAMES = """raw_names AS (
  SELECT feed, raw_name, COUNT(*) AS lines FROM (
    SELECT 'WHO' AS feed, Country AS raw_name FROM who_daily
    UNION ALL SELECT 'HISTORICAL', location FROM hist_series) GROUP BY ALL)"""

NORMALIZE_PLACE_NAMES_SQL = _with(RAW_NAMES) + \
    f"SELECT feed, raw_name, {norm_sql('raw_name')} AS country_norm, lines FROM raw_names"

NORMALIZE_WITH_ALIAS_TABLE_SQL = _with(RAW_NAMES, f"""win AS (
  SELECT k, t FROM (
    SELECT {fold_sql('alias_name')} AS k, {fold_sql('canonical_name')} AS t,
           ROW_NUMBER() OVER (PARTITION BY {fold_sql('alias_name')}
                              ORDER BY added_on DESC, alias_id DESC) AS rn
    FROM name_aliases) WHERE rn = 1)""") + f"""
SELECT feed, raw_name, COALESCE(t, {fold_sql('raw_name')}) AS country_norm,
       COALESCE(t IS NOT NULL AND t <> {fold_sql('raw_name')}, FALSE) AS aliased
FROM raw_names LEFT JOIN win ON win.k = {fold_sql('raw_name')}"""

SINGLE_FEED_PLACES_SQL = _with(RAW_NAMES) + f"""
SELECT country_norm, MIN(feed) AS only_in, CAST(SUM(lines) AS BIGINT) AS lines,
       COUNT(*) AS raw_spellings
FROM (SELECT feed, raw_name, {norm_sql('raw_name')} AS country_norm, lines FROM raw_names)
WHERE country_norm IS NOT NULL
GROUP BY country_norm HAVING COUNT(DISTINCT feed) = 1"""

PLACE_CODE_CONFLICTS_SQL = _with(WHO_KEYED) + """
SELECT Country_code, COUNT(DISTINCT country_norm) AS names,
       list_sort(list_distinct(list(country_norm))) AS name_list, COUNT(*) AS lines
FROM who_keyed WHERE Country_code IS NOT NULL AND country_norm IS NOT NULL
GROUP BY Country_code HAVING COUNT(DISTINCT country_norm) >= 2"""

# --- rollups ----------------------------------------------------------------

WEEKLY_ROLLUP_SQL = _with(WHO_KEYED) + """
SELECT country_norm, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(SUM(New_cases) AS BIGINT) AS new_cases, MAX(Cumulative_cases) AS cumulative_cases,
       CAST(SUM(New_deaths) AS BIGINT) AS new_deaths, MAX(Cumulative_deaths) AS cumulative_deaths
FROM who_keyed WHERE day IS NOT NULL GROUP BY ALL"""

REGION_MONTHLY_TOTALS_SQL = _with(WHO_KEYED) + """
SELECT WHO_region AS region, year_month, CAST(SUM(New_cases) AS BIGINT) AS new_cases,
       CAST(SUM(New_deaths) AS BIGINT) AS new_deaths, COUNT(DISTINCT country_norm) AS places
FROM who_keyed GROUP BY ALL"""

CONTINENT_MONTHLY_TOTALS_SQL = _with(HIST_KEYED) + """
SELECT continent, year_month, CAST(SUM(new_cases) AS BIGINT) AS new_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS new_deaths, COUNT(DISTINCT country_norm) AS places
FROM hist_keyed WHERE continent IS NOT NULL GROUP BY ALL"""

WORLD_VS_SUM_OF_PLACES_SQL = _with(HIST_KEYED) + """
SELECT year_month, w AS world_new_cases, p AS places_new_cases, w - p AS gap FROM (
  SELECT year_month,
         CAST(SUM(CASE WHEN country_norm = 'WORLD' THEN new_cases END) AS BIGINT) AS w,
         CAST(SUM(CASE WHEN continent IS NOT NULL THEN new_cases END) AS BIGINT) AS p,
         COUNT(CASE WHEN country_norm = 'WORLD' OR continent IS NOT NULL THEN 1 END) AS n
  FROM hist_keyed GROUP BY year_month) WHERE n > 0"""

TESTING_MONTHLY_SQL = _with(HIST_KEYED) + """
SELECT country_norm, year_month, CAST(SUM(new_tests) AS BIGINT) AS new_tests,
       MAX(total_tests) AS total_tests, AVG(positive_rate) AS mean_positive_rate,
       COUNT(new_tests) AS lines_with_tests
FROM hist_keyed GROUP BY ALL
HAVING COUNT(new_tests) + COUNT(total_tests) + COUNT(positive_rate) > 0"""

HOSPITAL_LOAD_MONTHLY_SQL = _with(HIST_KEYED) + """
SELECT country_norm, year_month, MAX(hosp_patients) AS peak_hosp, AVG(hosp_patients) AS mean_hosp,
       MAX(icu_patients) AS peak_icu
FROM hist_keyed GROUP BY ALL HAVING COUNT(hosp_patients) + COUNT(icu_patients) > 0"""

POPULATION_SHIFTS_SQL = _with(HIST_KEYED) + """
SELECT country_norm, year_month, COUNT(DISTINCT population) AS distinct_values,
       MIN(population) AS min_population, MAX(population) AS max_population,
       bool_or(population = 0) AS has_zero
FROM hist_keyed WHERE country_norm IS NOT NULL AND population IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT population) >= 2"""

STRINGENCY_GROWTH_CORRELATION_SQL = _with(HIST_KEYED) + """
SELECT country_norm, COUNT(*) AS months,
       CASE WHEN var_pop(s) > 0 AND var_pop(c) > 0 THEN corr(s, c) END AS correlation
FROM (SELECT country_norm, year_month, AVG(stringency_index) AS s, CAST(SUM(new_cases) AS DOUBLE) AS c
      FROM hist_keyed WHERE country_norm IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL)
WHERE s IS NOT NULL AND c IS NOT NULL
GROUP BY country_norm HAVING COUNT(*) >= 3"""

REPRODUCTION_RATE_PERCENTILES_SQL = _with(HIST_KEYED) + """
SELECT country_norm, CAST(year(date) AS INTEGER) AS year, COUNT(*) AS n,
       quantile_cont(reproduction_rate, 0.5) AS p50, quantile_cont(reproduction_rate, 0.9) AS p90
FROM hist_keyed WHERE country_norm IS NOT NULL AND reproduction_rate IS NOT NULL GROUP BY ALL"""

# --- daily series -----------------------------------------------------------

CUMULATIVE_REGRESSIONS_SQL = _with(WHO_KEYED, """d AS (
  SELECT country_norm, day, MAX(Cumulative_cases) AS v FROM who_keyed
  WHERE country_norm IS NOT NULL AND day IS NOT NULL GROUP BY ALL HAVING MAX(Cumulative_cases) IS NOT NULL)""") + """
SELECT country_norm, day, previous_day, v AS cumulative_cases, pv AS previous_cumulative_cases,
       pv - v AS "drop"
FROM (SELECT *, LAG(day) OVER w AS previous_day, LAG(v) OVER w AS pv FROM d
      WINDOW w AS (PARTITION BY country_norm ORDER BY day))
WHERE v < pv"""

ROLLING_7DAY_NEW_CASES_SQL = _with(WHO_KEYED, """d AS (
  SELECT country_norm, day, CAST(SUM(New_cases) AS BIGINT) AS daily_new_cases FROM who_keyed
  WHERE country_norm IS NOT NULL AND day IS NOT NULL GROUP BY ALL)""") + """
SELECT country_norm, day, daily_new_cases, CAST(COUNT(daily_new_cases) OVER w AS INTEGER) AS days_in_window,
       SUM(daily_new_cases) OVER w / NULLIF(COUNT(daily_new_cases) OVER w, 0) AS avg_7day
FROM d WINDOW w AS (PARTITION BY country_norm ORDER BY day
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

SMOOTHED_VS_RECOMPUTED_SQL = _with(HIST_KEYED, """d AS (
  SELECT country_norm, day, SUM(new_cases) AS daily, MAX(new_cases_smoothed) AS supplied FROM hist_keyed
  WHERE country_norm IS NOT NULL GROUP BY ALL)""") + """
SELECT country_norm, date, supplied, recomputed FROM (
  SELECT country_norm, day AS date, supplied, AVG(daily) OVER (PARTITION BY country_norm ORDER BY day
         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS recomputed FROM d)
WHERE supplied IS NOT NULL AND recomputed IS NOT NULL
  AND abs(supplied - recomputed) > greatest(1.0, 0.25 * abs(recomputed))"""

FLOW_CUMULATIVE_DRIFT_SQL = _with(WHO_KEYED, WHO_MONTHS) + """
SELECT country_norm, year_month, pm AS previous_month, who_new_cases AS flow_sum,
       who_cumulative_cases - pc AS cumulative_change,
       who_new_cases - (who_cumulative_cases - pc) AS drift
FROM (SELECT *,
        last_value(CASE WHEN who_cumulative_cases IS NOT NULL THEN year_month END IGNORE NULLS) OVER w AS pm,
        last_value(who_cumulative_cases IGNORE NULLS) OVER w AS pc
      FROM who_months WHERE country_norm IS NOT NULL AND year_month IS NOT NULL
      WINDOW w AS (PARTITION BY country_norm ORDER BY year_month
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE who_new_cases IS NOT NULL AND who_cumulative_cases IS NOT NULL AND pm IS NOT NULL"""

CONFLICTING_DAY_REPORTS_SQL = _with(WHO_KEYED) + """
SELECT country_norm, day,
       COUNT(DISTINCT row(New_cases, Cumulative_cases, New_deaths, Cumulative_deaths)) AS versions,
       COUNT(*) AS lines, COUNT(DISTINCT source_file) AS files
FROM who_keyed WHERE country_norm IS NOT NULL AND day IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT row(New_cases, Cumulative_cases, New_deaths, Cumulative_deaths)) >= 2"""

# --- silver and golden analytics -------------------------------------------

SILVER_CTES = ",\n".join([WHO_KEYED, HIST_KEYED, WHO_MONTHS, HIST_MONTHS, SILVER])

FEED_OVERLAP_BY_MONTH_SQL = "WITH " + SILVER_CTES + """
SELECT year_month, COUNT(CASE WHEN data_sources = 'WHO+HISTORICAL' THEN 1 END) AS both_feeds,
       COUNT(CASE WHEN data_sources = 'WHO' THEN 1 END) AS who_only,
       COUNT(CASE WHEN data_sources = 'HISTORICAL' THEN 1 END) AS hist_only
FROM silver GROUP BY year_month"""


def _mix(measure: str, who: str, hist: str) -> str:
    return (f"SELECT '{measure}' AS measure, COUNT(CASE WHEN {who} IS NOT NULL THEN 1 END) AS from_who, "
            f"COUNT(CASE WHEN {who} IS NULL AND {hist} IS NOT NULL THEN 1 END) AS from_hist, "
            f"COUNT(CASE WHEN {who} IS NULL AND {hist} IS NULL THEN 1 END) AS missing FROM silver")


PRECEDENCE_SOURCE_MIX_SQL = "WITH " + SILVER_CTES + "\n" + "\nUNION ALL ".join([
    _mix("final_new_cases", "who_new_cases", "hist_new_cases"),
    _mix("final_new_deaths", "who_new_deaths", "hist_new_deaths"),
    _mix("final_cumulative_cases", "who_cumulative_cases", "hist_total_cases"),
    _mix("final_cumulative_deaths", "who_cumulative_deaths", "hist_total_deaths")])

FEED_DISAGREEMENT_SQL = "WITH " + SILVER_CTES + """
SELECT * FROM (
  SELECT country_norm, year_month, who_new_cases, hist_new_cases,
         CAST(abs(who_new_cases - hist_new_cases) AS DOUBLE)
           / greatest(abs(who_new_cases), abs(hist_new_cases)) AS rel_diff
  FROM silver WHERE data_sources = 'WHO+HISTORICAL' AND who_new_cases IS NOT NULL
    AND hist_new_cases IS NOT NULL AND NOT (who_new_cases = 0 AND hist_new_cases = 0))
WHERE rel_diff > 0.2"""

NAMED_GOLDEN = "named AS (SELECT * FROM golden WHERE country_norm IS NOT NULL AND year_month IS NOT NULL)"

FIRST_REPORTED_MONTH_SQL = "WITH " + GOLDEN_CTES + ",\n" + NAMED_GOLDEN + """
SELECT country_norm, year_month AS first_month, final_cumulative_cases AS first_cumulative_cases,
       data_sources FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country_norm ORDER BY year_month) AS rn
  FROM named WHERE final_cumulative_cases > 0) WHERE rn = 1"""

MONTH_OVER_MONTH_GROWTH_SQL = "WITH " + GOLDEN_CTES + ",\n" + NAMED_GOLDEN + """
SELECT a.country_norm, a.year_month, a.final_new_cases, b.final_new_cases AS prev_new_cases,
       CAST(a.final_new_cases AS DOUBLE) / NULLIF(b.final_new_cases, 0) - 1 AS growth
FROM named a LEFT JOIN named b ON a.country_norm = b.country_norm
  AND b.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

MONTHLY_RANK_CASES_PER_MILLION_SQL = "WITH " + GOLDEN_CTES + ",\n" + NAMED_GOLDEN + """
SELECT year_month, country_norm, cases_per_million,
       CAST(RANK() OVER (PARTITION BY year_month ORDER BY cases_per_million DESC) AS INTEGER) AS rank,
       CAST(COUNT(*) OVER (PARTITION BY year_month) AS INTEGER) AS places_in_month
FROM named WHERE cases_per_million IS NOT NULL"""

PEAK_MONTH_PER_PLACE_SQL = "WITH " + GOLDEN_CTES + ",\n" + NAMED_GOLDEN + """
SELECT country_norm, year_month AS peak_month, final_new_cases AS peak_new_cases, months FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country_norm ORDER BY final_new_cases DESC, year_month) AS rn,
         COUNT(*) OVER (PARTITION BY country_norm) AS months
  FROM named WHERE final_new_cases IS NOT NULL) WHERE rn = 1"""

REPORTING_GAPS_SQL = "WITH " + GOLDEN_CTES + ",\n" + NAMED_GOLDEN + """,
span AS (SELECT country_norm, MIN(year_month) AS lo, MAX(year_month) AS hi FROM named GROUP BY 1),
every AS (SELECT country_norm, strftime(unnest(generate_series(CAST(lo || '-01' AS DATE),
                 CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH)), '%Y-%m') AS missing_month FROM span)
SELECT DISTINCT country_norm, missing_month FROM every
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.country_norm = every.country_norm
                  AND n.year_month = every.missing_month)"""

KPI_PLACES_ONLY_SQL = "WITH " + GOLDEN_CTES + """,
regions AS (SELECT DISTINCT country_norm FROM hist_keyed
            WHERE starts_with(iso_code, 'AGG_') AND continent IS NULL AND country_norm IS NOT NULL)
SELECT CAST(SUM(final_new_cases) AS BIGINT) AS total_cases, CAST(SUM(final_new_deaths) AS BIGINT) AS total_deaths,
       AVG(case_fatality_rate) AS avg_cfr, COUNT(DISTINCT country_norm) AS places
FROM golden WHERE country_norm IS NOT NULL AND country_norm NOT IN (SELECT country_norm FROM regions)"""

GOLDEN_FILE_LINEAGE_SQL = _with(WHO_KEYED, HIST_KEYED) + """
SELECT country_norm, year_month,
       COUNT(DISTINCT CASE WHEN f = 'W' THEN source_file END) AS who_files,
       COUNT(DISTINCT CASE WHEN f = 'H' THEN source_file END) AS hist_files,
       COUNT(CASE WHEN f = 'W' THEN 1 END) AS who_lines, COUNT(CASE WHEN f = 'H' THEN 1 END) AS hist_lines,
       MAX(received_at) AS latest_received_at
FROM (SELECT 'W' AS f, country_norm, year_month, source_file, received_at FROM who_keyed
      UNION ALL SELECT 'H', country_norm, year_month, source_file, received_at FROM hist_keyed)
WHERE country_norm IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL"""


def _cut(table: str, cutoff: str) -> str:
    return f"(SELECT * FROM {table} WHERE received_at <= TIMESTAMP '{cutoff}')"


AS_OF_GOLDEN_SQL = "WITH " + ",\n".join(golden_ctes(
    "", _cut("who_daily", "2023-01-01 00:00:00"), _cut("hist_series", "2023-01-01 00:00:00"))) + \
    "\nSELECT * FROM golden"

GOLDEN_CHANGE_REPORT_SQL = "WITH " + ",\n".join(
    golden_ctes("_b", _cut("who_daily", "2022-01-01 00:00:00"), _cut("hist_series", "2022-01-01 00:00:00"))
    + golden_ctes("_a", _cut("who_daily", "2023-01-01 00:00:00"), _cut("hist_series", "2023-01-01 00:00:00"))) + """
SELECT * FROM (
  SELECT COALESCE(b.country_norm, a.country_norm) AS country_norm,
         COALESCE(b.year_month, a.year_month) AS year_month,
         CASE WHEN b.country_norm IS NULL THEN 'added' WHEN a.country_norm IS NULL THEN 'removed'
              WHEN b.data_sources IS DISTINCT FROM a.data_sources
                OR b.final_new_cases IS DISTINCT FROM a.final_new_cases
                OR b.final_new_deaths IS DISTINCT FROM a.final_new_deaths
                OR b.final_cumulative_cases IS DISTINCT FROM a.final_cumulative_cases
                OR b.final_cumulative_deaths IS DISTINCT FROM a.final_cumulative_deaths THEN 'changed'
         END AS change,
         b.final_new_cases AS cases_before, a.final_new_cases AS cases_after,
         b.final_new_deaths AS deaths_before, a.final_new_deaths AS deaths_after
  FROM (SELECT * FROM golden_b WHERE country_norm IS NOT NULL AND year_month IS NOT NULL) b
  FULL OUTER JOIN (SELECT * FROM golden_a WHERE country_norm IS NOT NULL AND year_month IS NOT NULL) a
    ON b.country_norm = a.country_norm AND b.year_month = a.year_month)
WHERE change IS NOT NULL"""

# --- checks of deliveries ---------------------------------------------------

DUPLICATE_LINE_REPORT_SQL = """
SELECT feed, source_file, CAST(SUM(n) AS BIGINT) AS lines, COUNT(*) AS distinct_lines,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_lines FROM (
  SELECT 'who_daily' AS feed, source_file, n FROM (SELECT *, COUNT(*) AS n FROM who_daily GROUP BY ALL)
  UNION ALL
  SELECT 'hist_series', source_file, n FROM (SELECT *, COUNT(*) AS n FROM hist_series GROUP BY ALL))
GROUP BY feed, source_file HAVING SUM(n) > COUNT(*)"""

MANIFEST_RECONCILIATION_SQL = """
WITH ann AS (SELECT feed, source_file, MAX(declared_rows) AS declared_rows
             FROM (SELECT DISTINCT * FROM feed_files) GROUP BY feed, source_file),
landed AS (SELECT 'who_daily' AS feed, source_file, COUNT(*) AS landed_rows FROM who_daily GROUP BY source_file
           UNION ALL SELECT 'hist_series', source_file, COUNT(*) FROM hist_series GROUP BY source_file)
SELECT COALESCE(a.feed, l.feed) AS feed, COALESCE(a.source_file, l.source_file) AS source_file,
       a.declared_rows, COALESCE(l.landed_rows, 0) AS landed_rows,
       CASE WHEN a.feed IS NULL THEN 'not_announced' WHEN COALESCE(l.landed_rows, 0) = 0 THEN 'not_landed'
            WHEN a.declared_rows IS NULL THEN 'declared_missing'
            WHEN a.declared_rows <> COALESCE(l.landed_rows, 0) THEN 'count_mismatch' ELSE 'ok' END AS status
FROM ann a FULL OUTER JOIN landed l ON a.feed = l.feed AND a.source_file = l.source_file"""


def _list_sql(cols) -> str:
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


def header_order_sql(orders: dict) -> str:
    whens = " ".join(f"WHEN '{f}' THEN {_list_sql(c)}" for f, c in orders.items())
    return f"""
SELECT feed, source_file, header_line,
       COALESCE(len(list_distinct(n)) = len(n) AND list_sort(n) = list_sort(doc), FALSE) AS same_columns
FROM (SELECT DISTINCT feed, source_file, header_line, string_split(header_line, ',') AS n,
             CASE feed {whens} END AS doc FROM feed_files)
WHERE doc IS NULL OR n <> doc"""


REPORTING_LAG_PROFILE_SQL = _with(WHO_KEYED) + """
SELECT year_month, bucket, COUNT(*) AS lines, CAST(MAX(delay) AS INTEGER) AS max_delay_days FROM (
  SELECT year_month, CAST(received_at AS DATE) - day AS delay,
         CASE WHEN CAST(received_at AS DATE) - day < 0 THEN 'before_observation'
              WHEN CAST(received_at AS DATE) - day <= 1 THEN 'same_or_next_day'
              WHEN CAST(received_at AS DATE) - day <= 14 THEN 'within_2_weeks' ELSE 'late' END AS bucket
  FROM who_keyed WHERE day IS NOT NULL) GROUP BY ALL"""

APPROX_DISTINCT_PLACES_PER_MONTH_SQL = _with(WHO_KEYED, HIST_KEYED) + """
SELECT year_month, COUNT(DISTINCT country_norm) AS places_estimate FROM (
  SELECT country_norm, year_month FROM who_keyed UNION ALL SELECT country_norm, year_month FROM hist_keyed)
WHERE country_norm IS NOT NULL GROUP BY year_month"""

HEAVY_HITTER_REPORTERS_SQL = _with(WHO_KEYED) + """
SELECT country_norm, COUNT(*) AS est_lines FROM who_keyed WHERE country_norm IS NOT NULL
GROUP BY country_norm HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM who_daily)"""

HEADER_ORDER_CHECK_SQL = header_order_sql({spec.name: spec.column_names for spec in COVID.feeds})

# --- validation, dedupe, alerts ----------------------------------------------

VALIDATE_WHO_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {day_sql('Date_reported')} IS NULL THEN 'bad_date'
                 WHEN Country IS NULL OR trim(Country, ' ') = '' THEN 'no_place'
                 WHEN {day_sql('Date_reported')} > CAST(received_at AS DATE) THEN 'future_date'
                 WHEN Cumulative_cases < 0 OR Cumulative_deaths < 0 THEN 'negative_cumulative' END AS reason
  FROM who_daily) WHERE reason IS NOT NULL"""

VALIDATE_HIST_ROWS_SQL = """
SELECT source_file, location, date, reason FROM (
  SELECT *, CASE WHEN location IS NULL OR trim(location, ' ') = '' THEN 'no_place'
                 WHEN date > CAST(received_at AS DATE) THEN 'future_date'
                 WHEN total_cases < 0 OR total_deaths < 0 THEN 'negative_total'
                 WHEN population = 0 THEN 'zero_population'
                 WHEN positive_rate < 0 OR positive_rate > 1 OR stringency_index < 0
                      OR stringency_index > 100 THEN 'out_of_range' END AS reason
  FROM hist_series) WHERE reason IS NOT NULL"""

DEDUPE_WHO_LINES_SQL = "SELECT *, COUNT(*) AS copies FROM who_daily GROUP BY ALL"

STREAM_SURGE_ALERTS_SQL = _with(WHO_KEYED, """d AS (
  SELECT country_norm, day, CAST(SUM(New_cases) AS BIGINT) AS daily_new_cases FROM who_keyed
  WHERE country_norm IS NOT NULL AND day IS NOT NULL GROUP BY ALL)""") + """
SELECT country_norm, day, daily_new_cases, baseline FROM (
  SELECT *, COUNT(daily_new_cases) OVER w AS n, AVG(daily_new_cases) OVER w AS baseline FROM d
  WINDOW w AS (PARTITION BY country_norm ORDER BY day
               RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
WHERE n >= 3 AND daily_new_cases >= 100 AND daily_new_cases > 3 * baseline"""

STREAM_WHO_MONTHLY_ROLLUP_SQL = WHO_MONTHLY_ROLLUP_SQL
STREAM_GOLDEN_REFRESH_SQL = BUILD_COVID_SUMMARY_SQL
STREAM_QUARANTINE_WHO_SQL = VALIDATE_WHO_ROWS_SQL
