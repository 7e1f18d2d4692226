"""Align several feeds' place-periods side by side and choose measures.

Reconciliation is a single aggregation over the union of the feeds' keyed
lines rather than per-feed rollups followed by a full outer join: one shuffle
of partial aggregates, no sort, and the same plan works on streams.  The rule
that NULL keys never join is kept by a split key that is NULL when both keys
are present and the feed label otherwise, so NULL-keyed groups of different
feeds stay apart while equal non-NULL keys share a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.measures import per_scale, ratio
from tidewater.operators.periods import ENTITY, MONTH, measure_agg, with_keys
from tidewater.presets import FeedSpec, Precedence, Preset

_SPLIT = "_null_key_feed"
_FEED = "_feed"


def feed_frame(df: DataFrame, spec: FeedSpec, aliases: Mapping[str, str],
               keys: Sequence[str] = (ENTITY, MONTH)) -> DataFrame:
    """Keyed lines of one feed, with only the columns reconciliation needs."""
    keyed = with_keys(df, spec, aliases, "month")
    src = sorted({m.source for m in spec.measures})
    return keyed.select(*keys, F.lit(spec.label).alias(_FEED),
                        *[F.col(c).alias(f"{spec.label}__{c}") for c in src])


def reconcile_frames(frames: Sequence[tuple[FeedSpec, DataFrame]],
                     keys: Sequence[str] = (ENTITY, MONTH),
                     provenance: str = "data_sources") -> DataFrame:
    """Silver rows from keyed feed frames (see :func:`feed_frame`).

    Output: keys, every feed's measures in feed order, then ``provenance`` =
    the labels of the feeds that had at least one line, joined by ``+``.
    """
    union = None
    for _, frame in frames:
        union = frame if union is None else union.unionByName(frame, allowMissingColumns=True)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    split = F.when(any_null, F.col(_FEED))
    aggs = []
    for spec, _ in frames:
        for m in spec.measures:
            aggs.append(measure_agg(m, F.col(f"{spec.label}__{m.source}")))
    present = [F.max(F.col(_FEED) == spec.label).alias(f"_has_{i}")
               for i, (spec, _) in enumerate(frames)]
    grouped = union.groupBy(*keys, split.alias(_SPLIT)).agg(*aggs, *present)
    labels = F.concat_ws("+", *[F.when(F.col(f"_has_{i}"), F.lit(spec.label))
                                for i, (spec, _) in enumerate(frames)])
    out = [*keys] + [m.out for spec, _ in frames for m in spec.measures]
    return grouped.select(*out, labels.alias(provenance))


def partial_rows(lines: DataFrame, spec: FeedSpec, aliases: Mapping[str, str], keys: Sequence[str], group: str) -> DataFrame:
    """Partial results of one feed's lines per place, month and ``group``.

    Sums and maxima can be merged as they are; a mean is kept as its sum and count."""
    keyed = with_keys(lines, spec, aliases, "month")
    aggs = []
    for m in spec.measures:
        if m.how == "avg":
            aggs += [F.sum(F.col(m.source).cast("double")).alias(f"{m.out}_sum"), F.count(m.source).alias(f"{m.out}_count")]
        else:
            aggs.append(measure_agg(m))
    return keyed.groupBy(*keys, group).agg(*aggs).withColumn(_FEED, F.lit(spec.label))


def merge_partials(rows: DataFrame, preset: Preset, *further: Column) -> DataFrame:
    """Silver rows from the partial results of all feeds (see :func:`partial_rows`), then ``further`` aggregates."""
    keys = preset.keys
    split = F.when(F.col(keys[0]).isNull() | F.col(keys[1]).isNull(), F.col(_FEED))
    aggs = []
    for m in (m for spec in preset.feeds for m in spec.measures):
        if m.how == "avg":
            aggs.append(F.try_divide(F.sum(f"{m.out}_sum"), F.sum(f"{m.out}_count")).alias(m.out))
        else:
            aggs.append((F.sum if m.how == "sum" else F.max)(m.out).alias(m.out))
    present = [F.max(F.col(_FEED) == spec.label).alias(f"_has_{i}") for i, spec in enumerate(preset.feeds)]
    labels = F.concat_ws("+", *[F.when(F.col(f"_has_{i}"), F.lit(spec.label)) for i, spec in enumerate(preset.feeds)])
    grouped = rows.groupBy(*keys, split.alias(_SPLIT)).agg(*aggs, *present, *further)
    own = [*keys, _SPLIT, *[m.out for spec in preset.feeds for m in spec.measures], *[f"_has_{i}" for i in range(len(present))]]
    return grouped.select(*keys, *[m.out for spec in preset.feeds for m in spec.measures], labels.alias(preset.provenance),
                          *[c for c in grouped.columns if c not in own])


def reconcile(feeds: Sequence[tuple[FeedSpec, DataFrame]], aliases: Mapping[str, str],
              keys: Sequence[str] = (ENTITY, MONTH), provenance: str = "data_sources") -> DataFrame:
    """Silver layer from raw feed lines: normalise, roll up, align, label."""
    frames = [(spec, feed_frame(df, spec, aliases, keys)) for spec, df in feeds]
    return reconcile_frames(frames, keys, provenance)


def prefer(df: DataFrame, rules: Sequence[Precedence]) -> list:
    """Columns choosing, per rule, the first non-NULL source column."""
    return [F.coalesce(*[F.col(s) for s in r.sources]).alias(r.out) for r in rules]


def summarize(silver: DataFrame, preset: Preset, *further: str) -> DataFrame:
    """Golden rows: precedence-chosen measures and three rates per silver row.

    Per-million rates divide the final cumulative counts by population, then
    scale; the fatality rate is deaths over cases as a fraction.  A NULL or
    zero divisor gives NULL.  ``further`` columns come last.  One projection, so no shuffle.
    """
    k1, k2 = preset.keys
    chosen = silver.select(k1, k2, preset.provenance, *prefer(silver, preset.precedence), *further)
    return chosen.select(
        *[c for c in chosen.columns if c not in further],
        per_scale(preset.cumulative_cases, preset.population, preset.per).alias("cases_per_million"),
        per_scale(preset.cumulative_deaths, preset.population, preset.per).alias("deaths_per_million"),
        ratio(preset.cumulative_deaths, preset.cumulative_cases).alias("case_fatality_rate"),
        *further,
    )
