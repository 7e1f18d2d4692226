"""Alias-table graphs: chain resolution and equivalence classes.

Both run as a logarithmic number of distributed rounds over the alias
entries; each round is a join and an aggregation, and its result is written
to the shared checkpoint folder so lineage never grows across rounds.

* Chain resolution doubles pointers: after round ``k`` every key knows the
  name ``2**k`` steps down its chain, the smallest name among those steps,
  and the step count to the chain's end if reached.  ``ceil(log2(n)) + 1``
  rounds cover any chain or cycle of ``n`` keys.
* Equivalence classes use alternating large-star and small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
  until the edge set stops changing; every node then links to the smallest
  node of its component.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.names import fold_name
from tidewater.session import checkpoint_dir


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def alias_edges(aliases: DataFrame) -> DataFrame:
    """``key, target``: folded alias entries without self-maps; among entries
    of one key the latest ``added_on`` wins, then the greatest ``alias_id``."""
    e = aliases.select(fold_name("alias_name").alias("key"), fold_name("canonical_name").alias("target"),
                       "added_on", "alias_id")
    e = e.where(F.col("key").isNotNull() & F.col("target").isNotNull() & (F.col("key") != F.col("target")))
    return e.groupBy("key").agg(F.max_by("target", F.struct("added_on", "alias_id")).alias("target"))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Final name, hop count and cycle flag of every alias key.

    A key whose chain reaches a name that is not a key resolves to that name
    after ``hops`` entries; a key whose chain repeats a name is cyclic, with
    NULL hops and the smallest name of the cycle it runs into."""
    spark = edges.sparkSession
    edges = _materialize(edges)
    n = edges.count()
    keys = edges.select(F.col("key").alias("k2"))
    # Round 0: one step.  t = name reached, m = smallest name among the steps
    # taken so far (excluding t), d = steps to the chain's end if reached.
    state = (edges.join(keys, edges["target"] == keys["k2"], "left")
             .select(F.col("key").alias("x"), F.col("target").alias("t"), F.col("key").alias("m"),
                     F.when(F.col("k2").isNull(), F.lit(1)).alias("d")))
    state = _materialize(state)
    rounds = max(1, math.ceil(math.log2(max(n, 1))) + 1)
    step = 1
    for _ in range(rounds):
        a, b = state.alias("a"), state.alias("b")
        j = a.join(b, F.col("a.t") == F.col("b.x"), "left")
        done = F.col("b.x").isNull()
        state = j.select(
            F.col("a.x").alias("x"),
            F.when(done, F.col("a.t")).otherwise(F.col("b.t")).alias("t"),
            F.when(done, F.col("a.m")).otherwise(F.least(F.col("a.m"), F.col("b.m"))).alias("m"),
            F.when(done, F.col("a.d")).otherwise(F.lit(step) + F.col("b.d")).alias("d"))
        state = _materialize(state)
        step *= 2
    a, b = state.alias("a"), state.alias("b")
    j = a.join(b, F.col("a.t") == F.col("b.x"), "left")
    cyclic = F.col("a.d").isNull()
    return j.select(F.col("a.x").alias("alias_key"),
                    F.when(cyclic, F.col("b.m")).otherwise(F.col("a.t")).alias("final_name"),
                    F.col("a.d").cast("int").alias("hops"), cyclic.alias("cyclic"))


def _sym(e: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops and repeats removed."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("mn"))
    j = e.join(m, "u").where(F.col("v") > F.col("u"))
    return _sym(j.select(F.col("v").alias("u"), F.least(F.col("u"), F.col("mn")).alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    low = e.where(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("mn"))
    return _sym(low.join(m, "u").select(F.col("v").alias("u"), F.col("mn").alias("v")).unionByName(
        m.select("u", F.col("mn").alias("v"))))


def _edge_signature(e: DataFrame) -> tuple:
    """Count and order-free digest of the edge set; equal sets agree."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first())


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``name, group_name`` for every node, ``group_name`` being the smallest
    node of its connected component.

    ``nodes``: column ``name``; ``links``: columns ``u, v`` (undirected).
    Rounds run until the edge set stops changing."""
    e = _materialize(_sym(links.select("u", "v")))
    before, now = None, _edge_signature(e)
    while now != before and now[0]:
        e = _materialize(_small_star(_large_star(e)))
        before, now = now, _edge_signature(e)
    label = e.groupBy("u").agg(F.min("v").alias("mn")).select(
        F.col("u").alias("name"), F.least(F.col("u"), F.col("mn")).alias("group_name"))
    all_nodes = nodes.select("name").where(F.col("name").isNotNull()).distinct()
    return all_nodes.join(label, "name", "left").select("name", F.coalesce("group_name", "name").alias("group_name"))


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``component_labels`` with each component's ``group_size``."""
    labelled = component_labels(nodes, links)
    sizes = labelled.groupBy("group_name").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return labelled.join(sizes, "group_name").select("name", "group_name", "group_size")


def alias_components(aliases: DataFrame) -> DataFrame:
    """Equivalence classes of every folded spelling linked by any entry."""
    e = aliases.select(fold_name("alias_name").alias("u"), fold_name("canonical_name").alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = e.select(F.col("u").alias("name")).unionByName(e.select(F.col("v").alias("name")))
    return components(nodes, e)
