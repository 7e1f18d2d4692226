"""A log of changes in each month's top places, kept current as deliveries stream in.

Spark's state store holds the total of every place in a month and the month's present top places.  A late line
therefore changes its own month's ranking, however old that is.  Lines are added up in the tasks that read them,
so a busy reporter sends one number per arrival to its month's state.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators.periods import ENTITY, MONTH, with_keys
from tidewater.presets import COVID, WHO_DAILY
from tidewater.sources.tables import Environment, publish, stream_progress
from tidewater.streaming.jobs import arrivals, run

_KEYS = [MONTH, ENTITY, "at"]


def _added_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.groupby(_KEYS, as_index=False)["cases"].sum()


class TopPlaces(StatefulProcessor):
    """Emits a row for each place that an arrival brings into its month's top places or drops from them.

    Places rank by their total, then by name."""

    def __init__(self, places: int):
        self._places = places

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._totals = handle.getMapState("totals", "place string", "cases bigint")
        self._top = handle.getValueState("top", "places array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        news: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for row in rows:
            news[row["at"]][row[ENTITY]] += row["cases"]
        totals = {place[0]: cases[0] for place, cases in self._totals.iterator()}
        top = set(self._top.get()[0]) if self._top.exists() else set()
        changed = set()
        rank = lambda place: (-totals[place], place)
        for at in sorted(news):
            last = max(map(rank, top)) if len(top) == self._places else None
            for place, cases in news[at].items():
                totals[place] = totals.get(place, 0) + cases
                changed.add(place)
            now = heapq.nsmallest(self._places, top | news[at].keys(), key=rank)
            if last and rank(now[-1]) > last:  # corrections took cases away, so any other place may follow
                now = heapq.nsmallest(self._places, totals, key=rank)
            now = set(now)
            for change, moved in (("entered", now - top), ("left", top - now)):
                for place in sorted(moved):
                    yield Row(year_month=key[0], country_norm=place, at=at, change=change, new_cases=totals[place])
            top = now
        for place in changed:
            self._totals.updateValue((place,), (totals[place],))
        self._top.update((sorted(top),))

    def close(self) -> None:
        pass


def stream_top_changes(spark: SparkSession, folder: str, env: Environment, places: int = 10, trigger: dict | None = None,
                       files_per_trigger: int | None = None) -> str:
    """Log when places enter or leave a month's top ten by new cases; deliveries are read in order of arrival."""
    lines = with_keys(arrivals(spark, folder, WHO_DAILY, files_per_trigger), WHO_DAILY, COVID.aliases)
    lines = lines.where(F.col(ENTITY).isNotNull() & F.col(MONTH).isNotNull() & F.col("New_cases").isNotNull())
    sums = lines.select(MONTH, ENTITY, F.unix_micros("received_at").alias("at"), F.col("New_cases").alias("cases")).mapInPandas(
        _added_up, f"{MONTH} string, {ENTITY} string, at bigint, cases bigint")
    changes = sums.groupBy(MONTH).transformWithState(
        TopPlaces(places), f"{MONTH} string, {ENTITY} string, at bigint, change string, new_cases bigint", "Append", "None")
    changes = changes.select(MONTH, ENTITY, F.timestamp_micros("at").alias("changed_at"), "change", "new_cases")

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = f"batch-{batch_id}"  # a replayed batch replaces itself
        publish(batch, env, "golden", "top_change_log", F.lit(key), [key])

    run(spark, changes.writeStream.option("checkpointLocation", stream_progress(spark, env, "top_changes")).foreachBatch(handle), trigger)
    return env.name("golden", "top_change_log")
