import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators.aliases import alias_components, alias_edges, components, resolve_chains


def _aliases(spark, pairs):
    rows = [(i + 1, a, b, "analyst", dt.date(2024, 1, 1)) for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, "alias_id bigint, alias_name string, canonical_name string, "
                                       "origin string, added_on date")


def brute_closure(pairs):
    f = {}
    for a, b in pairs:  # later entries win (same date, greater id)
        if a != b:
            f[a] = b
    out = {}
    for k in f:
        seen, cur, hops = [k], f[k], 1
        while cur in f and cur not in seen:
            seen.append(cur)
            cur, hops = f[cur], hops + 1
        if cur in f:  # repeated a name: on a cycle
            cyc, c = [cur], f[cur]
            while c != cur:
                cyc.append(c)
                c = f[c]
            out[k] = (min(cyc), None, True)
        else:
            out[k] = (cur, hops, False)
    return out


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


NAMES = [chr(ord("A") + i) for i in range(12)]


def test_chain_cycle_and_self_map(spark):
    pairs = [("A", "B"), ("B", "C"), ("X", "Y"), ("Y", "Z"), ("Z", "X"), ("W", "Z"), ("Q", "Q")]
    got = {r[0]: (r[1], r[2], r[3]) for r in resolve_chains(alias_edges(_aliases(spark, pairs))).collect()}
    assert got == brute_closure(pairs)
    assert got["W"] == ("X", None, True)
    assert got["A"] == ("C", 2, False)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES)), min_size=1, max_size=20))
def test_closure_matches_brute_force(spark, pairs):
    got = {r[0]: (r[1], r[2], r[3]) for r in resolve_chains(alias_edges(_aliases(spark, pairs))).collect()}
    assert got == brute_closure(pairs)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES)), min_size=1, max_size=20))
def test_components_match_union_find(spark, pairs):
    got = {r[0]: (r[1], r[2]) for r in alias_components(_aliases(spark, pairs)).collect()}
    assert got == brute_components(pairs)


def test_long_path_converges(spark):
    names = [f"N{i:03d}" for i in range(60)]
    random.Random(7).shuffle(names)
    links = spark.createDataFrame(list(zip(names, names[1:])), "u string, v string")
    nodes = spark.createDataFrame([(n,) for n in names], "name string")
    got = components(nodes, links).collect()
    assert {r[1] for r in got} == {min(names)} and {r[2] for r in got} == {60}
