"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct lower-case words and the beginnings of long words, hashed
to a fixed number of buckets.  The machine learns a weight and a short vector for each bucket.
A score adds the weights *and* the products of every two terms' vectors, so a pair such as
an insult with a mention of a group can count for more than both apart.

Training takes the labelled rows with the smallest hashes of their ids, up to ``max_training_rows``, as hashed
terms, not texts.  Executors search them for telling pairs of terms; the gradient steps run in one process.  Only terms that training rows use unevenly between
the labels take part, so thousands of ordinary words in a long text don't drown a few telling ones.  A term
also takes part when its use is uneven only among the rows that hold some other term: alone it says nothing,
but the pair does.
Scoring reads every whole text where it lies, with no shuffle.

Defined results for odd input: null and empty texts get the score of a text without telling
terms; labels other than 0 and 1 (null too) are not learned from; with no labelled row of either
kind every score is 0; rows that repeat an id are scored once each; other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import free_kept

BUCKETS = 1 << 20
#: Lengths of the word beginnings that count as terms.
_STEMS = (4, 5)
#: A pair of terms can't be told from chance when fewer training rows hold it.
_LEAST_ROWS = 8
#: Tasks that share the search for telling pairs.
_PAIR_TASKS = 32
_WORDS = re.compile(r"[^\W\d_]{2,}").findall


def _word_terms(word: str) -> tuple[int, ...]:
    """Buckets of a word and of its beginnings."""
    terms = [word, *(f"{word[:n]}*" for n in _STEMS if len(word) > n)]
    return tuple(zlib.crc32(term.encode()) % BUCKETS for term in terms)


def hashed_terms(text: str) -> np.ndarray:
    """Distinct buckets of a text's terms, ascending."""
    buckets: set[int] = set()
    for word in set(_WORDS(text.lower())):
        buckets.update(_word_terms(word))
    return np.array(sorted(buckets), dtype=np.int32)


@dataclass
class FactorizationMachine:
    """``bias``, and for each of the ``terms`` (buckets) a weight and a vector."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, places: np.ndarray) -> float:
        """Log odds of a text with the terms at these places."""
        vectors = self.vectors[places]
        pairs = vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)
        return float(self.bias + self.weights[places].sum() + pairs.sum() / 2)


def _unevenness(used: list[np.ndarray], totals: list[int], n_log_n: np.ndarray) -> np.ndarray:
    """Likelihood-ratio statistic of each term's use in the rows of either label."""
    cells = sum(n_log_n[seen] + n_log_n[total - seen] for seen, total in zip(used, totals))
    both, rows = used[0] + used[1], sum(totals)
    return 2 * (cells - n_log_n[both] - n_log_n[rows - both] - n_log_n[totals[0]] - n_log_n[totals[1]] + n_log_n[rows])


@dataclass
class _LabelledRows:
    """Training rows by label, their terms numbered from 0.

    For either label, row ``k`` holds ``terms[starts[k]:starts[k + 1]]``, and term ``t`` lies in the rows
    ``owners[firsts[t]:firsts[t + 1]]``."""

    known: np.ndarray  # whether a term tells something alone
    sides: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, sides: list[list[np.ndarray]], terms: np.ndarray, alone: np.ndarray) -> _LabelledRows:
        place = np.full(BUCKETS, -1, dtype=np.int32)
        place[terms] = np.arange(len(terms))
        made = []
        for side in sides:
            rows = [at[at >= 0] for at in (place[row] for row in side)]
            flat, sizes = np.concatenate([np.empty(0, np.int64), *rows]), [len(row) for row in rows]
            owners = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)[np.argsort(flat, kind="stable")]
            ends = lambda counts: np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
            made.append((flat, ends(sizes), owners, ends(np.bincount(flat, minlength=len(terms)))))
        return cls(np.isin(terms, alone), made)

    def paired(self, first: int, step: int) -> np.ndarray:
        """Terms that tell something only together with another one, found from every ``step``-th term on."""
        count = len(self.known)
        n_log_n = _n_log_n(sum(len(starts) for _, starts, _, _ in self.sides))
        found = np.zeros(count, dtype=bool)
        for term in range(first, count, step):
            # so high that chance brings about one pair in all
            least = 2 * np.log(count * (self.known.sum() if self.known[term] else count))
            held = [owners[firsts[term]:firsts[term + 1]] for _, _, owners, firsts in self.sides]
            sizes = [len(rows) for rows in held]
            # no partner can tell more than the labels of these rows themselves
            if 2 * (n_log_n[sum(sizes)] - n_log_n[sizes[0]] - n_log_n[sizes[1]]) <= least:
                continue
            near = [self._beside(side, rows) for side, rows in zip(self.sides, held)]
            often = np.flatnonzero((near[0] + near[1] >= _LEAST_ROWS) & ~self.known)
            partners = often[_unevenness([seen[often] for seen in near], sizes, n_log_n) > least]
            if len(partners):
                found[partners] = found[term] = True
        return np.flatnonzero(found)

    def _beside(self, side: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
        """How many of these rows of one label hold each term."""
        flat, starts, _, firsts = side
        count = len(starts) - 1
        if 2 * len(rows) > count:  # counting the other rows is less work
            return np.diff(firsts) - self._beside(side, np.setdiff1d(np.arange(count), rows, assume_unique=True))
        held = [flat[starts[row]:starts[row + 1]] for row in rows]
        return np.bincount(np.concatenate([np.empty(0, np.int64), *held]), minlength=len(self.known))


def _n_log_n(most: int) -> np.ndarray:
    numbers = np.arange(most + 1)
    return numbers * np.log(np.maximum(numbers, 1))


def _telling_terms(rows: list[np.ndarray], labels: np.ndarray, spark: SparkSession | None) -> np.ndarray:
    """Buckets whose use differs clearly between the labels, in all rows or in those that hold some other term."""
    sides = [[row for row, y in zip(rows, labels) if y == label] for label in (0, 1)]
    used = [np.bincount(np.concatenate([np.empty(0, np.int32), *side]), minlength=BUCKETS) for side in sides]
    gain = _unevenness(used, [len(side) for side in sides], _n_log_n(len(rows)))
    alone = np.flatnonzero(gain > 12)  # a chance of about 1 in 2,000 each
    terms = np.flatnonzero(used[0] + used[1] >= _LEAST_ROWS)
    labelled = _LabelledRows.of(sides, terms, alone)
    paired = labelled.paired(0, 1) if spark is None else _paired_on_executors(spark, labelled)
    return np.union1d(alone, terms[paired])


def _paired_on_executors(spark: SparkSession, labelled: _LabelledRows) -> np.ndarray:
    """All of ``labelled.paired``, a share of the terms in each task."""
    sent = spark.sparkContext.broadcast(labelled)  # bounded by the number of training rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(sent.value.paired(first, _PAIR_TASKS), pa.int64())], ["term"])

    found = spark.range(0, _PAIR_TASKS, 1, _PAIR_TASKS).mapInArrow(run, "term long").collect()
    sent.destroy()  # frees the workers' copies too
    return np.array(sorted({row["term"] for row in found}), dtype=np.int64)


def fit(rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 12,
        rate: float = 0.1, decay: float = 1e-5, seed: int = 7, spark: SparkSession | None = None) -> FactorizationMachine:
    """Train on hashed terms with 0/1 labels by AdaGrad steps on the logistic loss.

    With a session, its executors look for the pairs of terms that matter."""
    terms = _telling_terms(rows, labels, spark)
    random = np.random.default_rng(seed)
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(terms, float(np.log(positive / (1 - positive))), np.zeros(len(terms)),
                                 random.normal(0, 0.01, (len(terms), factors)))
    places = [np.flatnonzero(np.isin(terms, row, assume_unique=True)) for row in rows]
    seen_bias, seen_weights, seen_vectors = 1e-6, np.full(len(terms), 1e-6), np.full((len(terms), factors), 1e-6)
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            at = places[k]
            error = 1 / (1 + np.exp(-np.clip(model.margin(at), -30, 30))) - labels[k]
            seen_bias += error**2
            model.bias -= rate * error / np.sqrt(seen_bias)
            if len(at):
                vectors = model.vectors[at]
                for values, seen, slope in ((model.weights, seen_weights, error + decay * model.weights[at]),
                                            (model.vectors, seen_vectors, error * (vectors.sum(axis=0) - vectors) + decay * vectors)):
                    seen[at] += slope**2
                    values[at] -= rate * slope / np.sqrt(seen[at])
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_training_rows: int = 8_000) -> FactorizationMachine | None:
    """Learn from the rows of ``docs`` that have a 0/1 label; None if one kind is missing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            terms = [hashed_terms(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), batch.column(1)], ["terms", "label"])

    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(max_training_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "_id").select("text", "label").mapInArrow(run, "terms binary, label int").collect()
    answers = np.array([row["label"] for row in rows])
    if len(set(answers.tolist())) < 2:
        return None
    return fit([np.frombuffer(row["terms"], np.int32) for row in rows], answers, spark=docs.sparkSession)


def score(docs: DataFrame, model: FactorizationMachine | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the chance, from 0 to 1, that its text is toxic."""
    if model is None:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit(0.0).alias("score"))
    scores = _scorer(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_texts = scores()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1)), pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine | None, least: float, text_col: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows whose text scores ``least`` or more."""
    if model is None:
        return docs
    scores, at = _scorer(docs, model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_texts = scores()
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(at)) < least))

    return docs.mapInArrow(run, docs.schema)


def _scorer(docs: DataFrame, model: FactorizationMachine) -> Callable[[], Callable[[pa.Array], np.ndarray]]:
    """Sends the model to the executors; what it returns makes each task's scoring function."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # at most one weight and vector for each bucket

    def make() -> Callable[[pa.Array], np.ndarray]:
        free_kept()
        machine = sent.value
        place = {int(bucket): k for k, bucket in enumerate(machine.terms)}
        known: dict[str, tuple[int, ...]] = {}  # words met so far

        def margin(text: str) -> float:
            found: set[int] = set()
            for word in set(_WORDS(text.lower())):
                at = known.get(word)
                if at is None:
                    if len(known) >= 300_000:
                        known.clear()
                    at = known[word] = tuple(place[bucket] for bucket in _word_terms(word) if bucket in place)
                found.update(at)
            return machine.margin(np.array(sorted(found), dtype=np.int64))

        return lambda texts: 1 / (1 + np.exp(-np.clip([margin(text.as_py() or "") for text in texts], -30, 30)))

    return make
