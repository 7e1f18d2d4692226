"""Feed descriptions and the COVID-19 configuration.

A :class:`FeedSpec` says which column holds the place name, which holds the
observation day, and how each measure rolls up from days to months.  The
operators read everything from specs, so another pair of overlapping feeds
only needs another preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# The seven whole-name aliases applied to folded names of both feeds.
COVID_ALIASES: dict[str, str] = {
    "UNITED STATES OF AMERICA": "UNITED STATES",
    "RUSSIAN FEDERATION": "RUSSIA",
    "IRAN (ISLAMIC REPUBLIC OF)": "IRAN",
    "KOREA, REPUBLIC OF": "SOUTH KOREA",
    "VIET NAM": "VIETNAM",
    "CZECHIA": "CZECH REPUBLIC",
    "COTE D'IVOIRE": "IVORY COAST",
}


@dataclass(frozen=True)
class Measure:
    """One rolled-up measure: ``out`` = ``how``(``source``) per place-period."""

    out: str
    source: str
    how: str  # "sum" for flows, "max" for running totals, "avg" for levels


@dataclass(frozen=True)
class FeedSpec:
    """How one delivered feed maps onto the place-period model."""

    name: str  # name of the delivered-lines table
    label: str  # provenance label in data_sources
    entity: str  # raw place-name column
    date: str  # observation-day column
    date_is_text: bool  # True when the day arrives as yyyy-MM-dd text
    measures: tuple[Measure, ...]
    columns: tuple[tuple[str, str], ...]  # feed columns in documented order
    bronze_table: str
    lineage: tuple[str, str] = ("source_file", "received_at")

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))

    @property
    def lines_schema(self) -> StructType:
        """Feed columns plus the delivery lineage (file path, arrival time)."""
        ddl = ", ".join(f"`{c}` {t}" for c, t in self.columns)
        return StructType.fromDDL(f"{ddl}, source_file string, received_at timestamp")


@dataclass(frozen=True)
class Precedence:
    """``out`` takes the first non-NULL of ``sources``; zero is a value."""

    out: str
    sources: tuple[str, ...]


@dataclass(frozen=True)
class Preset:
    feeds: tuple[FeedSpec, ...]
    aliases: dict[str, str]
    keys: tuple[str, str] = ("country_norm", "year_month")
    provenance: str = "data_sources"
    precedence: tuple[Precedence, ...] = ()
    population: str = "population"
    cumulative_cases: str = "final_cumulative_cases"
    cumulative_deaths: str = "final_cumulative_deaths"
    per: float = 1_000_000.0
    silver_table: str = "covid_unified"
    golden_table: str = "covid_summary_by_country"
    extra: dict = field(default_factory=dict)

    def feed(self, name: str) -> FeedSpec:
        for f in self.feeds:
            if f.name == name or f.label == name:
                return f
        raise KeyError(name)


WHO_DAILY = FeedSpec(
    name="who_daily",
    label="WHO",
    entity="Country",
    date="Date_reported",
    date_is_text=True,
    measures=(
        Measure("who_new_cases", "New_cases", "sum"),
        Measure("who_cumulative_cases", "Cumulative_cases", "max"),
        Measure("who_new_deaths", "New_deaths", "sum"),
        Measure("who_cumulative_deaths", "Cumulative_deaths", "max"),
    ),
    columns=(
        ("Date_reported", "string"),
        ("Country_code", "string"),
        ("Country", "string"),
        ("WHO_region", "string"),
        ("New_cases", "bigint"),
        ("Cumulative_cases", "bigint"),
        ("New_deaths", "bigint"),
        ("Cumulative_deaths", "bigint"),
    ),
    bronze_table="who_covid_daily",
)

HIST_SERIES = FeedSpec(
    name="hist_series",
    label="HISTORICAL",
    entity="location",
    date="date",
    date_is_text=False,
    measures=(
        Measure("hist_new_cases", "new_cases", "sum"),
        Measure("hist_total_cases", "total_cases", "max"),
        Measure("hist_new_deaths", "new_deaths", "sum"),
        Measure("hist_total_deaths", "total_deaths", "max"),
        Measure("hist_population", "population", "avg"),
    ),
    columns=(
        ("iso_code", "string"),
        ("continent", "string"),
        ("location", "string"),
        ("date", "date"),
        ("total_cases", "bigint"),
        ("new_cases", "bigint"),
        ("total_deaths", "bigint"),
        ("new_deaths", "bigint"),
        ("total_tests", "bigint"),
        ("new_tests", "bigint"),
        ("stringency_index", "double"),
        ("population", "bigint"),
        ("new_cases_smoothed", "double"),
        ("new_deaths_smoothed", "double"),
        ("reproduction_rate", "double"),
        ("icu_patients", "bigint"),
        ("hosp_patients", "bigint"),
        ("positive_rate", "double"),
        ("tests_per_case", "double"),
    ),
    bronze_table="covid_historical_series",
)

COVID = Preset(
    feeds=(WHO_DAILY, HIST_SERIES),
    aliases=COVID_ALIASES,
    precedence=(
        Precedence("final_new_cases", ("who_new_cases", "hist_new_cases")),
        Precedence("final_new_deaths", ("who_new_deaths", "hist_new_deaths")),
        Precedence("final_cumulative_cases", ("who_cumulative_cases", "hist_total_cases")),
        Precedence("final_cumulative_deaths", ("who_cumulative_deaths", "hist_total_deaths")),
        Precedence("population", ("hist_population",)),
    ),
)
