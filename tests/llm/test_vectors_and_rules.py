"""Whitening, clustering and quality rules against plain versions, on rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import centroids, quality_rules, whitening
from tidewater.llm.vectors import principal_axes, products

VECTORS = "vec_id long, embedding array<float>, cluster string, n string"  # cluster, n: extra columns whose names clash


def _vectors(count, width, seed=4):
    draw = np.random.default_rng(seed)
    mixed = draw.normal(size=(count, width)) @ np.diag(np.linspace(0.5, 0.02, width)) + draw.normal(size=width)
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [1e30] * width, [0.5] * (width + 1)]
    values = [*mixed.astype(np.float32).tolist(), *odd]
    values += values[:5]  # repeated rows
    return [(k if k % 7 else None, v, "x", "x") for k, v in enumerate(values)]


def _whole(rows, width):
    """Usable vectors as whole numbers, with their ids."""
    good = [(i, v) for i, v, *_ in rows if v and len(v) == width and all(c is not None and math.isfinite(c) and abs(c) < 1e5 for c in v)]
    return [i for i, _ in good], [[math.floor(1024 * float(np.float32(c))) for c in v] for _, v in good]


def test_whitening_equals_exact_sums_and_a_library_decomposition(spark):
    width, rows = 12, _vectors(300, 12)
    ids, whole = _whole(rows, width)
    n, sums = len(whole), [sum(column) for column in zip(*whole)]
    covariance = np.array([[float(Fraction(n * sum(v[i] * v[j] for v in whole) - sums[i] * sums[j], n * n)) for j in range(width)] for i in range(width)])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    expected = (np.array(whole) - np.array(sums) / n) @ axes[:, :8] / np.sqrt(values[:8])
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert len(got) == 8 * n and {r["n"] for r in got} == {n} and 0 < got[0]["identity_error"] < 1e-9
    deviations = [sum((n * x - s) ** 2 for x, s in zip(v, sums)) for v in whole]
    assert Counter((r["vec_id"], r["deviation"]) for r in got if r["component"] == 1) == Counter(zip(ids, deviations))
    for k in range(8):
        found = sorted((r["deviation"], r["whitened"]) for r in got if r["component"] == k + 1)
        mine = np.array(sorted(zip(deviations, expected[:, k])))
        sign = np.sign(found[0][1] * mine[0][1])
        assert np.allclose([w for _, w in found], sign * mine[:, 1], atol=1e-7)
        assert math.isclose([r["explained"] for r in got if r["component"] == k + 1][0], values[k] / values.sum(), rel_tol=1e-9)


def test_whitening_of_empty_and_constant_tables(spark):
    for rows in ([], [(1, [0.5, 0.5], "", ""), (2, [0.5, 0.5], "", "")], [(1, None, "", "")]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
    line = [(k, [float(k), 2.0 * k], "", "") for k in range(5)]
    assert whitening.whiten(spark.createDataFrame(line, VECTORS)).agg(F.max("component")).first()[0] == 1


@pytest.mark.parametrize("rank, width", [(1, 1), (5, 5), (3, 7), (8, 8)])
def test_principal_axes_rebuild_the_scatter(rank, width):
    half = np.random.default_rng(rank).normal(size=(width, rank)) * 10.0 ** np.arange(rank)
    values, axes = principal_axes(half @ half.T)
    assert len(values) == rank and (np.diff(values) <= 0).all()
    assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-12) and np.allclose(axes * values @ axes.T, half @ half.T, rtol=1e-12, atol=1e-12 * values[0])


def test_products_of_large_numbers_are_exact():
    for largest in (9, 1 << 20, 1 << 25, 1 << 40):
        values = np.random.default_rng(1).integers(-largest, largest, size=(50, 3))
        assert (products(values) == values.astype(object).T @ values.astype(object)).all()


def _plain_clusters(ids, whole, clusters, rounds):
    order = sorted(zip(ids, whole), key=lambda row: (hashlib.sha256(f"3:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))
    middle = [v for _, v in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))
    for _ in range(rounds):
        groups = [[] for _ in middle]
        for v in whole:
            groups[nearest(v)[1]].append(v)
        middle = [[sum(column) // len(group) for column in zip(*group)] if group else old for group, old in zip(groups, middle)]
    found = [nearest(v) for v in whole]
    inertia = Counter()
    for distance, k in found:
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return Counter((i, k, distance, inertia[k], sum(inertia.values()), digest[k]) for i, (distance, k) in zip(ids, found))


@pytest.mark.parametrize("count", [3, 400])
def test_clusters_equal_a_plain_version(spark, count):
    rows = _vectors(count, 64)
    ids, whole = _whole(rows, 64)
    got = centroids.cluster(spark.createDataFrame(rows, VECTORS).repartition(3))
    assert Counter(map(tuple, got.collect())) == _plain_clusters(ids, whole, 8, 10)


def test_clusters_of_tied_and_missing_vectors(spark):
    corners = [(k, [float(k % 3 == 0), float(k % 3 == 1)], "", "") for k in range(12)]
    got = centroids.cluster(spark.createDataFrame(corners, VECTORS), width=2, clusters=2)
    assert Counter(map(tuple, got.collect())) == _plain_clusters(*_whole(corners, 2), 2, 10)
    assert centroids.cluster(spark.createDataFrame([], VECTORS)).count() == 0


# --- quality rules ---------------------------------------------------------------

DOCS = "doc_id long, text string, kept string, lines string"  # kept, lines: extra columns whose names clash


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_version(spark):
    pick = random.Random(2)
    texts = [pick.choice(" \t\n").join(pick.choice(["a", "b", "été", "😀|", "c#<\n", " ", "D"]) for _ in range(pick.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n ", "word " * 40_000, "a b c d e a b c d e", "a a a a a a", "\n\n", "x\nx \nx\n", "one two three four"]
    rows = [(None if k == 3 else k // 2, text, "", "") for k, text in enumerate(texts)]
    got = quality_rules.judge(quality_rules.text_statistics(spark.createDataFrame(rows, DOCS)), []).collect()
    expected = [(row[0], *_plain_counts(row[1])) for row in rows]
    assert Counter((r["doc_id"], *[r[c] for c in quality_rules.COUNTS]) for r in got) == Counter(expected)
    failed = lambda n, repeated: n < 10 or 100 * repeated > 20 * n
    assert all(r["kept"] is not r["base_failed"] and r["base_failed"] is failed(r["n_words"], r["n_repeat_words"]) for r in got)


def _labelled(spark, seed):
    """Made-up texts: poor ones are short and full of symbols, or shouted; symbols in long texts are fine."""
    pick = random.Random(seed)
    rows = []
    for k in range(900):
        kind, long = k % 6, pick.random() < 0.5
        words = [f"w{pick.randrange(10**6)}" for _ in range(pick.randrange(150, 300) if long else pick.randrange(20, 60))]
        if kind == 0 or (kind == 1 and long):
            words = [w + "#" for w in words]
        if kind == 2:
            words = [w.upper() + "!" for w in words]
        poor = kind == 2 or (kind == 0 and not long)
        rows.append((k, " ".join(words), int(not poor) if k % 50 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return quality_rules.text_statistics(docs).join(docs.select("doc_id", "quality"), "doc_id")


def test_rules_find_what_makes_texts_poor(spark):
    rules = quality_rules.learn(_labelled(spark, 1))
    assert any(len(rule) == 2 for rule in rules)  # symbols alone don't make a text poor
    fresh = _labelled(spark, 2)
    found = quality_rules.judge(fresh, rules).join(fresh.select("doc_id", "quality"), "doc_id").where("quality IS NOT NULL")
    counts = {(r["quality"], r["kept"]): r["count"] for r in found.groupBy("quality", "kept").count().collect()}
    assert counts[0, False] >= 0.95 * (counts[0, False] + counts.get((0, True), 0))
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts.get((1, False), 0))


def test_no_rules_without_labels_of_both_kinds(spark):
    labelled = _labelled(spark, 1)
    assert quality_rules.learn(labelled.where("quality = 1")) == [] == quality_rules.learn(labelled.limit(0))
