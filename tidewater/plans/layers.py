"""Bronze, silver and golden builds.

A refresh replaces each table whole, so a rerun, or a run after a failure at any stage,
leaves the same tables.  Silver and golden are built month by month from what their source's months hold
(see :mod:`tidewater.plans.incremental`), so later loads only redo the months that they touch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.reconcile import reconcile, summarize
from tidewater.plans.incremental import file_list, update_golden, update_silver
from tidewater.presets import COVID, FeedSpec, Preset
from tidewater.sources.feeds import INGESTED_AT, SOURCE_FILE, bronze_frame
from tidewater.sources.tables import Environment, ensure_layers, publish, read_layer


class StageFailed(RuntimeError):
    """A refresh stage failed; later stages were not run."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.stage = stage
        self.cause = cause


def ingest(lines: DataFrame, spec: FeedSpec, env: Environment) -> str:
    """Replace a feed's bronze table with every delivered line; returns its name."""
    return publish(bronze_frame(lines, spec), env, "bronze", spec.bronze_table, files=file_list)


def read_bronze(spark: SparkSession, env: Environment, spec: FeedSpec) -> DataFrame:
    """A feed's bronze rows, columns in the order of :func:`bronze_frame`."""
    return read_layer(spark, env, "bronze", spec.bronze_table).select(*spec.column_names, INGESTED_AT, SOURCE_FILE)


def unified(bronze: Mapping[str, DataFrame], preset: Preset = COVID) -> DataFrame:
    """Silver rows from each feed's bronze (or delivered) lines, by feed name."""
    return reconcile([(spec, bronze[spec.name]) for spec in preset.feeds], preset.aliases,
                     preset.keys, preset.provenance)


def golden(lines: Mapping[str, DataFrame], preset: Preset = COVID) -> DataFrame:
    """Golden rows straight from delivered lines (no tables written)."""
    return summarize(unified(lines, preset), preset)


def refresh(spark: SparkSession, deliveries: Mapping[str, DataFrame], env: Environment,
            preset: Preset = COVID) -> list[str]:
    """Rebuild both bronze tables, silver and golden; returns the four table
    names in write order.  A failing stage raises :class:`StageFailed` naming
    it, and leaves later tables unwritten."""
    ensure_layers(spark, env)
    written = []
    stages = [(f"bronze.{spec.bronze_table}",
               (lambda s=spec: ingest(deliveries[s.name], s, env))) for spec in preset.feeds]
    stages += [(f"silver.{preset.silver_table}", lambda: update_silver(spark, env, preset)),
               (f"golden.{preset.golden_table}", lambda: update_golden(spark, env, preset))]
    for stage, run in stages:
        try:
            written.append(run())
        except Exception as exc:  # report the stage, keep the cause
            raise StageFailed(stage, exc) from exc
    return written
