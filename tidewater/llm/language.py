"""Language identification that allows for mixed texts.

Every language has a distribution over hashed character trigrams.  A text is taken as a
mixture: expectation-maximisation finds the shares of the languages under which its trigrams
are likeliest.  Languages are then taken out one by one, smallest share first, and the set
with the best likelihood after a penalty for each member is kept.  The reported language is the
one with the largest share.

Training reads the labelled rows with the smallest hashes of their ids, up to
``max_training_rows``, and brings only trigram counts together.  Prediction reads every whole
text where it lies.

Defined results for odd input: a null text, or one without letters, is ``und`` with score 0, and so
is every text if no labelled row has letters; null labels are not learned from; of languages with
equal shares the alphabetically first is reported; rows that repeat an id are each predicted;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNDETERMINED = "und"
_SPACE = 32
#: Trigrams overlap, so they carry about a third of the evidence that independent ones would.
_PENALTY = 3.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space for what is no letter."""
    table = np.full(sys.maxunicode + 1, _SPACE, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        character = chr(code)
        if character.isalpha():
            table[code] = ord(character.lower()[0])
    return table


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's trigrams around letters, and how often each occurs."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = _letters()[codes]
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]  # one space between words
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    seen = np.bincount(mixed[codes[1:-1] != _SPACE] >> np.uint32(16), minlength=BUCKETS)
    buckets = np.flatnonzero(seen)
    return buckets, seen[buckets]


@dataclass
class LanguageModel:
    """Languages in order, and the chance of each trigram bucket in each (buckets x languages)."""

    languages: list[str]
    chances: np.ndarray


def mixture(chances: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Shares that maximise the likelihood of the counts, and its logarithm."""
    total = counts.sum()
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(rounds if chances.shape[1] > 1 else 0):
        updated = shares * ((counts / (chances @ shares)) @ chances) / total
        moved = np.abs(updated - shares).max()
        shares = updated
        if moved < 1e-3:
            break
    return shares, float(counts @ np.log(chances @ shares))


def language_set(model: LanguageModel, text: str) -> list[tuple[str, float]]:
    """Languages of a text with their shares, largest first; empty if it has no letter."""
    buckets, counts = trigram_counts(text)
    if not len(buckets) or not model.languages:
        return []
    chances, members = model.chances[buckets], np.arange(len(model.languages))
    penalty, best = _PENALTY * np.log(counts.sum() + 1), None
    while len(members):
        shares, likelihood = mixture(chances[:, members], counts)
        value = likelihood - penalty * len(members)
        if best is None or value >= best[0]:
            best = value, members, shares
        # hopeless languages go together, else the one with the smallest share
        keep = shares > max(shares.min(), 0.005)
        members = members[keep]
    _, members, shares = best
    return sorted(((model.languages[k], float(share)) for k, share in zip(members, shares)), key=lambda pair: (-pair[1], pair[0]))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          max_training_rows: int = 8_000) -> LanguageModel:
    """Learn trigram distributions from rows with a language label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                buckets, counts = trigram_counts(text.as_py())
                sums.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))[buckets] += counts
        for lang, seen in sums.items():
            buckets = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(buckets), pa.string()), pa.array(buckets, pa.int32()), pa.array(seen[buckets])], ["lang", "bucket", "n"])

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(max_training_rows).distinct()
    rows = (known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "_id").select("lang", "text"))
    counts = rows.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # at most BUCKETS rows for each language
    languages = sorted(set(table["lang"].to_pylist()))
    seen = np.zeros((BUCKETS, len(languages)))
    place = {lang: k for k, lang in enumerate(languages)}
    seen[table["bucket"].to_numpy(), [place[lang] for lang in table["lang"].to_pylist()]] = table["n"].to_numpy()
    return LanguageModel(languages, (seen + 0.05) / (seen.sum(axis=0) + 0.05 * BUCKETS))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for every row.

    ``languages`` lists the text's language set with shares; ``score`` is the largest share."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers for each language
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                        ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [language_set(sent.value, text.as_py()) for text in batch.column(1)]
            first = [langs[0] if langs else (UNDETERMINED, 0.0) for langs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in first]), pa.array([min(share, 1.0) for _, share in first], pa.float64()),
                 pa.array([[{"lang": lang, "share": share} for lang, share in langs] for langs in found], schema.field(3).type)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>")
