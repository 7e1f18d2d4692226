"""Place-name inventories: how raw spellings map to keys, which keys only one
feed uses, and which codes carry several names.

Every inventory first collapses lines to distinct raw names with counts
(partial aggregation absorbs any hot name), and normalises only those.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.names import fold_name, normalize_entity
from tidewater.presets import FeedSpec


def raw_name_counts(feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """``feed, raw_name, lines``: one row per feed label and raw spelling."""
    parts = [df.groupBy(F.col(spec.entity).alias("raw_name")).agg(F.count(F.lit(1)).alias("lines"))
             .select(F.lit(spec.label).alias("feed"), "raw_name", "lines")
             for spec, df in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_keys(feeds: Sequence[tuple[FeedSpec, DataFrame]], aliases: Mapping[str, str]) -> DataFrame:
    """How every raw spelling of every feed maps to its join key."""
    counts = raw_name_counts(feeds)
    return counts.select("feed", "raw_name", normalize_entity("raw_name", aliases).alias("country_norm"),
                         "lines")


def alias_winners(aliases: DataFrame) -> DataFrame:
    """``alias_key, target``: per folded alias name, the entry added last
    (then the greatest id) wins."""
    return (aliases.select(fold_name("alias_name").alias("alias_key"),
                           fold_name("canonical_name").alias("target"), "added_on", "alias_id")
            .groupBy("alias_key")
            .agg(F.max_by("target", F.struct("added_on", "alias_id")).alias("target")))


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Targets of every alias key with two or more, by origin; ``in_force`` marks the
    one that :func:`alias_winners` chooses."""
    entry = aliases.select(fold_name("alias_name").alias("alias_key"), fold_name("canonical_name").alias("target"),
                           "origin", "added_on", "alias_id")
    rows = entry.groupBy("alias_key", "target", "origin").agg(F.count(F.lit(1)).alias("entries"), F.max("added_on").alias("last_added_on"))
    torn = entry.groupBy("alias_key").agg(F.min("target").alias("_least"), F.max("target").alias("_most"),
                                          F.max_by("target", F.struct("added_on", "alias_id")).alias("_winner"))
    return rows.join(torn.where("_least <> _most"), "alias_key").select(
        "alias_key", "target", "origin", "entries", "last_added_on", (F.col("target") == F.col("_winner")).alias("in_force"))


def keys_with_alias_table(feeds: Sequence[tuple[FeedSpec, DataFrame]], aliases: DataFrame) -> DataFrame:
    """Like :func:`name_keys` but with the analysts' alias table in place of
    the built-in aliases; one lookup, chains not followed."""
    counts = raw_name_counts(feeds).select("feed", "raw_name", fold_name("raw_name").alias("folded"))
    win = alias_winners(aliases)
    joined = counts.join(win, counts["folded"] == win["alias_key"], "left")
    return joined.select(
        "feed", "raw_name",
        F.coalesce("target", "folded").alias("country_norm"),
        F.coalesce(F.col("target").isNotNull() & (F.col("target") != F.col("folded")),
                   F.lit(False)).alias("aliased"))


def single_feed_places(feeds: Sequence[tuple[FeedSpec, DataFrame]], aliases: Mapping[str, str]) -> DataFrame:
    """Keys found in exactly one feed, with its line count and spellings."""
    keyed = name_keys(feeds, aliases).where(F.col("country_norm").isNotNull())
    per_feed = keyed.groupBy("country_norm", "feed").agg(
        F.sum("lines").alias("lines"), F.count("raw_name").alias("raw_spellings"))
    return (per_feed.groupBy("country_norm")
            .agg(F.count(F.lit(1)).alias("_feeds"), F.first("feed").alias("only_in"),
                 F.first("lines").alias("lines"), F.first("raw_spellings").alias("raw_spellings"))
            .where(F.col("_feeds") == 1).drop("_feeds"))


def code_conflicts(lines: DataFrame, spec: FeedSpec, aliases: Mapping[str, str],
                   code: str = "Country_code") -> DataFrame:
    """Codes used with two or more distinct keys, with the sorted key list."""
    pairs = (lines.where(F.col(code).isNotNull())
             .groupBy(code, spec.entity).agg(F.count(F.lit(1)).alias("lines"))
             .select(code, normalize_entity(spec.entity, aliases).alias("country_norm"), "lines")
             .where(F.col("country_norm").isNotNull()))
    return (pairs.groupBy(code)
            .agg(F.count_distinct("country_norm").alias("names"),
                 F.array_sort(F.collect_set("country_norm")).alias("name_list"),
                 F.sum("lines").alias("lines"))
            .where(F.col("names") >= 2))
