"""Quality rules: ordered threshold rules, learned from labelled texts.

Every text is reduced to a few statistics, such as how many of its words stand in repeated passages.
Sequential covering then learns what poor texts look like.  A rule grows condition by condition on two thirds
of the labelled rows, each time by the threshold that gains most information, and is pruned on the other third to the
conditions that hold there.  What it covers is set aside and the next rule is learned, until no rule
is precise enough.  The result is a list such as ``symbols >= 0.4 and words >= 12: poor`` that a person can read,
check and edit, and that runs as one conditional expression.

Only built-in functions run.  Learning counts labelled rows per combination of threshold steps once; all later
steps work on these counts.

Defined results for odd input: null and empty texts have no words, and all their counts are 0; shares without
words are 0.  Rows that repeat an id each get their own result.  Labels other than 0 and 1 are ignored.  Without
labels of both kinds no rule is learned, so only the base rules decide.  An empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import staged

#: Character sets, as they stand inside a pattern's brackets.
_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "A-Z"
_MARKS = "!?"
#: Words in a window that counts as a repeated passage.
_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What rules may test: a count, and the one it is a share of.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "different_words": ("n_different", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "n_words"),
}


def _count(characters: str) -> Column:
    """How many characters of the text belong to a set."""
    return (F.size(F.split("text", f"[{characters}]")) - 1).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts of every text.

    ``n_repeat_words`` counts the words in 5-word windows that occur twice or more in the text, the first
    occurrence included.  Windows are compared by 64-bit hashes."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = F.filter(F.split("text", f"[{_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    rows = rows.select("doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"), lines.alias("lines"),
                       F.char_length(F.regexp_replace("text", f"[{_SPACE}]+", "")).cast("long").alias("word_chars"), _count(_SYMBOLS).alias("n_symbols"),
                       _count(_CAPITALS).alias("n_capitals"), _count(_MARKS).alias("n_marks"))
    # each step refers to the arrays of the one before by name, so that none is computed anew for each element
    size = F.size("hashes")
    window = lambda word, at: F.xxhash64(word, *[F.get("hashes", at + k) for k in range(1, _WINDOW)])
    rows = rows.select("doc_id", size.cast("long").alias("n_words"), F.size(F.array_distinct("hashes")).cast("long").alias("n_different"),
                       F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       "word_chars", "n_symbols", "n_capitals", "n_marks",
                       F.transform(F.slice("hashes", 1, F.greatest(size - (_WINDOW - 1), F.lit(0))), window).alias("windows"))
    placed = F.sort_array(F.transform("windows", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")
    same = lambda entry, at: F.get("placed", at)["value"] == entry["value"]
    again = F.filter("placed", lambda entry, at: same(entry, at - 1) | same(entry, at + 1))
    rows = rows.withColumn("starts", F.sort_array(F.transform(again, lambda entry: entry["at"]))).drop("placed")
    covered = F.transform("starts", lambda start, at: F.least(F.lit(_WINDOW), F.coalesce(F.get("starts", at + 1) - start, F.lit(_WINDOW))))
    repeated = F.aggregate(covered, F.lit(0).cast("long"), lambda total, words: total + words)
    return rows.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long"))).drop("starts")


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A feature's value is at least (``above``) or less than a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def feature(name: str) -> Column:
    """A feature's value; 0 where it has no base to be a share of."""
    count, base = FEATURES[name]
    return F.col(count).cast("double") if base is None else F.coalesce(F.try_divide(count, base), F.lit(0.0))


def failed_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that a row's statistics meet; null if they meet none."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        every = rule[0].column()
        for condition in rule[1:]:
            every = every & condition.column()
        first = F.when(every, " and ".join(map(str, rule))).otherwise(first)
    return first


def _thresholds(rows: DataFrame, steps: int) -> dict[str, list[float]]:
    """Values that rules may compare with: quantiles of each feature among good and among poor texts."""
    shares = [k / steps for k in range(steps + 1)]
    found: dict[str, set[float]] = {name: set() for name in FEATURES}
    for row in rows.groupBy("good").agg(*[F.percentile_approx(name, shares, 10_000).alias(name) for name in FEATURES]).collect():
        for name in FEATURES:
            found[name].update(row[name])
    return {name: sorted(values) for name, values in found.items()}


class _Cells:
    """Labelled rows counted by combination of threshold steps."""

    def __init__(self, rows: DataFrame, thresholds: dict[str, list[float]]):
        self.thresholds = thresholds
        step = lambda value, values: F.size(F.filter(F.array(*[F.lit(t) for t in values]), lambda t: t <= value))
        steps = [step(F.col(name), values).alias(name) for name, values in thresholds.items()]
        self.rows = staged(rows.select("good", "grow", *steps).groupBy("good", "grow", *thresholds).count(), "rule-cells")

    def test(self, condition: Condition) -> Column:
        step = self.thresholds[condition.feature].index(condition.threshold) + 1
        return F.col(condition.feature) >= step if condition.above else F.col(condition.feature) < step

    def test_all(self, rule: Rule) -> Column:
        every = F.lit(True)
        for condition in rule:
            every = every & self.test(condition)
        return every

    def candidates(self, rows: DataFrame) -> tuple[int, int, list[tuple[Condition, int, int]]]:
        """Poor and good rows in all, and under each further condition."""
        each = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("step")) for name in self.thresholds])).alias("at")
        counted = rows.select("good", "count", each).groupBy("at.name", "at.step").agg(
            F.sum(F.when(~F.col("good"), F.col("count")).otherwise(0)).alias("poor"), F.sum(F.when(F.col("good"), F.col("count")).otherwise(0)).alias("good")).collect()
        by_step = {(r["name"], r["step"]): (r["poor"], r["good"]) for r in counted}
        name = next(iter(self.thresholds))
        poor, good = (sum(v[k] for key, v in by_step.items() if key[0] == name) for k in (0, 1))
        found = []
        for name, values in self.thresholds.items():
            below = [0, 0]
            for step, threshold in enumerate(values):
                below = [b + v for b, v in zip(below, by_step.get((name, step), (0, 0)), strict=True)]
                found += [(Condition(name, False, threshold), *below), (Condition(name, True, threshold), poor - below[0], good - below[1])]
        return poor, good, found


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Information that a condition gains about the poor rows it keeps."""
    return after[0] * (log2(after[0] / sum(after)) - log2(before[0] / sum(before))) if after[0] else 0.0


def learn(statistics: DataFrame, most_rules: int = 12, most_conditions: int = 3, precision: float = 0.9, steps: int = 24) -> list[Rule]:
    """Rules for poor texts from :func:`text_statistics` with a 0/1 column ``quality`` (0: poor).

    Texts that fail the base rules teach nothing new and are left out.
    A rule is kept if at least ``precision`` of what it covers among the rows held back for pruning is poor, one
    further good row being added to the count so that rules with little behind them fail."""
    labelled = statistics.where(F.col("quality").isin(0, 1) & ~base_failed()).select(
        (F.col("quality") == 1).alias("good"), (F.xxhash64(*statistics.columns) % 3 != 0).alias("grow"), *[feature(name).alias(name) for name in FEATURES])
    labelled = staged(labelled, "labelled-statistics")
    thresholds = _thresholds(labelled, steps)
    if not all(thresholds.values()):
        return []
    cells = _Cells(labelled, thresholds)
    left, rules = cells.rows, []
    while len(rules) < most_rules:
        rule = _grown(cells, left.where("grow"), most_conditions)
        rule = _pruned(cells, left.where("NOT grow"), rule, precision) if rule else rule
        if not rule:
            break
        rules.append(rule)
        left = left.where(~cells.test_all(rule))
    return rules


def _grown(cells: _Cells, rows: DataFrame, most: int) -> Rule:
    rule: Rule = ()
    while len(rule) < most:
        poor, good, found = cells.candidates(rows.where(cells.test_all(rule)))
        if not poor or not good:
            break
        best = max(found, key=lambda c: _gain((poor, good), c[1:]))
        if _gain((poor, good), best[1:]) < 1e-9:
            break
        rule += (best[0],)
    return rule


def _pruned(cells: _Cells, rows: DataFrame, rule: Rule, precision: float) -> Rule:
    """The shortest of the rule's most precise beginnings; empty if none is precise enough."""
    counts = [F.sum(F.when(cells.test_all(rule[:k]) & (F.col("good") == good), F.col("count")).otherwise(0))
              for k in range(1, len(rule) + 1) for good in (False, True)]
    found = [n or 0 for n in rows.agg(*[c.alias(f"c{k}") for k, c in enumerate(counts)]).first()]
    worth = [poor / (poor + good + 1) for poor, good in zip(found[::2], found[1::2], strict=True)]
    best = max(range(len(rule)), key=lambda k: (worth[k], -k))
    return rule[:best + 1] if worth[best] >= precision else ()


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``rule`` (the first learned rule that a text fails)."""
    return statistics.select("doc_id", *COUNTS, base_failed().alias("base_failed"), failed_rule(rules).alias("rule")).select(
        "*", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))
