"""Places under all their names: master records, map matches, and golden by the analysts' aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.names import fold_name, normalize_entity
from tidewater.operators.aliases import alias_edges, resolve_chains
from tidewater.operators.periods import ENTITY
from tidewater.operators.reconcile import merge_partials, partial_rows, summarize
from tidewater.operators.similarity import similar_names
from tidewater.plans.jobs import feed_lines
from tidewater.presets import COVID, HIST_SERIES, WHO_DAILY
from tidewater.sources.feeds import read_lines, read_table


def merged_golden(lines: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Golden rows with every place under the last name of its alias chain.

    ``names`` counts the names behind a row that the built-in aliases would keep apart.  Lines are rolled up by
    spelling first, so only a small table is matched with the aliases."""
    final = resolve_chains(alias_edges(aliases)).select(F.col("alias_key").alias("_folded"), "final_name")
    rows = None
    for spec in COVID.feeds:
        part = partial_rows(lines[spec.name].withColumn("_folded", fold_name(spec.entity)), spec, COVID.aliases, COVID.keys, "_folded")
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    rows = rows.join(final, "_folded", "left").withColumn("_name", F.col(ENTITY)).withColumn(ENTITY, F.coalesce("final_name", "_folded"))
    silver = merge_partials(rows, COVID, F.size(F.collect_set("_name")).cast("long").alias("names"))
    return summarize(silver, COVID, "names")


def golden_with_analyst_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows in which places that the analysts' aliases join share their rows."""
    return merged_golden(feed_lines(spark, data_dir), read_table(spark, data_dir, "name_aliases"))


def place_records(who: DataFrame, hist: DataFrame, shapes: DataFrame) -> DataFrame:
    """One record per place of either feed: codes, region, continent, population, spellings and map shapes.

    Of codes and regions the most frequent one counts.  Lines are first collapsed to the
    distinct combinations of these columns."""
    who = who.groupBy("Country", "Country_code", "WHO_region").agg(F.count(F.lit(1)).alias("lines"))
    population = F.when(F.col("population") > 0, F.struct("date", "population"))
    hist = hist.groupBy("location", "iso_code", "continent").agg(F.count(F.lit(1)).alias("lines"), F.max(population).alias("latest"))
    total = F.coalesce(F.col("iso_code").startswith("AGG_") & F.col("continent").isNull(), F.lit(False))
    rows = who.select(F.col("Country").alias("spelling"), "lines", F.col("Country_code").alias("country_code"), F.col("WHO_region").alias("region")).unionByName(
        hist.select(F.col("location").alias("spelling"), "lines", "iso_code", "continent", "latest", total.alias("total")), allowMissingColumns=True)
    rows = rows.withColumn(ENTITY, normalize_entity("spelling", COVID.aliases)).where(F.col(ENTITY).isNotNull())
    usual = ["country_code", "region", "iso_code", "continent"]
    counts = rows.select(ENTITY, "lines", F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in usual])).alias("at"))
    counts = counts.where("at.value IS NOT NULL").groupBy(ENTITY, "at.kind", "at.value").agg(F.sum("lines").alias("lines"))
    most = {c: F.when(F.col("kind") == c, F.struct(-F.col("lines"), F.col("value"))) for c in usual}
    chosen = counts.groupBy(ENTITY).agg(*[F.min(order)["value"].alias(c) for c, order in most.items()])
    places = rows.groupBy(ENTITY).agg(F.max("latest")["population"].alias("population"), F.coalesce(F.max("total"), F.lit(False)).alias("regional_total"),
                                      F.array_sort(F.collect_set("spelling")).alias("spellings"))
    named = shapes.groupBy(normalize_entity("name_en", COVID.aliases).alias(ENTITY)).agg(F.array_sort(F.collect_list("shape_id")).alias("shape_ids"))
    return places.join(chosen, ENTITY, "left").join(named, ENTITY, "left").select(
        ENTITY, *usual, "population", "regional_total", "spellings", F.coalesce("shape_ids", F.array().cast("array<bigint>")).alias("shape_ids"))


def place_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master record of every place, to join to golden figures."""
    return place_records(read_lines(spark, data_dir, WHO_DAILY), read_lines(spark, data_dir, HIST_SERIES), read_table(spark, data_dir, "map_names"))


def map_suggestions(places: DataFrame, shapes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Shapes with a name similar to that of a place (column ``country_norm``) which no shape matches, best first."""
    shapes = shapes.select("shape_id", "name_en", normalize_entity("name_en", COVID.aliases).alias("_name"))
    names = shapes.select("_name").where("_name IS NOT NULL").distinct()
    unmatched = places.select(ENTITY).distinct().join(names, F.col(ENTITY) == F.col("_name"), "left_anti")
    found = similar_names(unmatched, names, threshold).join(shapes, F.col("b") == F.col("_name"))
    rank = F.rank().over(Window.partitionBy("a").orderBy(F.desc("similarity")))
    return found.select(F.col("a").alias(ENTITY), "shape_id", "name_en", "similarity", rank.cast("int").alias("rank"))


def suggest_map_matches(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every shape that a place without one on the base map may stand for."""
    lines = feed_lines(spark, data_dir)
    places = [lines[spec.name].select(normalize_entity(spec.entity, COVID.aliases).alias(ENTITY)).distinct() for spec in COVID.feeds]
    return map_suggestions(places[0].union(places[1]), read_table(spark, data_dir, "map_names"), threshold)
