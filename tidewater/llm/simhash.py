"""Near-duplicate documents by SimHash, found with the generalised pigeonhole.

1. *Fingerprint.*  Every word shingle is hashed with XXH64; a bit of the
   document's fingerprint is set when more than half its shingles set it.
2. *Partition the bits.*  Correlated bits go to the same group, so that groups
   differ as independently as they can.
3. *Allocate thresholds.*  If two fingerprints differ in at most ``r`` bits and
   the groups' thresholds add up to ``r - groups + 1``, at least one group differs
   by no more than its own threshold.  Dynamic programming picks the number of
   groups and their (unequal) thresholds with the lowest estimated count of probe
   rows and candidates; a threshold of -1 leaves a group out.
4. *Probe and verify.*  Each distinct fingerprint looks up every value of a group
   within its threshold; the join keeps pairs within ``r`` bits.  No true pair is lost.
5. *Components* of those links, between fingerprints, give each document the smallest id it reaches.

Copies share a fingerprint and are collapsed before the join.  A fingerprint has at
most ``sum(C(64, i), i <= r)`` neighbours (2,081 for two bits), so links grow with the
number of fingerprints, not with the square of a group.

Defined results for odd input: null and blank texts have fingerprint zero, which links
like any other; a text of fewer words than a shingle is one shingle; rows that repeat an id are
grouped each by its own text; rows with a null id take part, and their component is the smallest
non-null id (null if there is none); an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import free_kept, join_groups, staged, with_ids, with_row_keys
from tidewater.operators.aliases import component_labels

BITS = 64
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one text, as an unsigned 64-bit number."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(gram), 42) for gram in grams], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        votes += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, row_key: Column, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``row, doc_id, fp`` (the fingerprint's bits as a signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["row", "doc_id", "fp"])

    rows = docs.select(row_key.alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, "row long, doc_id long, fp long")


def _bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits ``i`` and ``j`` both set (64 x 64)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            rows += len(values)
        cells = np.append(both.ravel(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells)), pa.int32()), pa.array(cells)], ["cell", "n"])

    sums = distinct.select("fp").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in sums.collect():  # 4,097 numbers, whatever the table's size
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, rows: int, groups: int) -> list[list[int]]:
    """Split the bits into equal groups, each grown from a free bit by adding the free
    bits that correlate most with those it already has."""
    share = both / max(rows, 1)
    set_share = np.diag(share)
    spread = np.sqrt(np.maximum(set_share * (1 - set_share), 1e-9))
    tie = np.abs(share - np.outer(set_share, set_share)) / np.outer(spread, spread)
    free, made = set(range(BITS)), []
    for left in range(groups, 0, -1):
        group = [min(free)]
        free.remove(group[0])
        for _ in range(-(-(len(free) + 1) // left) - 1):
            best = max(free, key=lambda bit: (tie[bit, group].mean(), -bit))
            group.append(best)
            free.remove(best)
        made.append(sorted(group))
    return made


def _chance_within(differ: np.ndarray, threshold: int) -> float:
    """Chance that two random fingerprints differ in at most ``threshold`` of these bits."""
    chance = np.zeros(threshold + 1)
    chance[0] = 1
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return float(chance.sum())


def plan_probes(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The bit groups and thresholds with the lowest estimated cost.

    Cost counts the probe rows sent and the candidate pairs compared."""
    rows = max(rows, 2)  # so that an empty table gets a short plan too
    set_share = np.diag(both) / rows
    differ = 2 * set_share * (1 - set_share)
    best = None
    for groups in range(1, distance + 2):
        made = correlated_groups(both, rows, groups)
        # lowest cost by sum of (threshold + 1), group after group; the sum must be distance + 1
        table = {0: (0.0, [])}
        for bits in made:
            grown = {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, distance + 1 - used):
                    more = 0.0
                    if t >= 0:
                        more = rows * sum(comb(len(bits), i) for i in range(t + 1)) + rows**2 / 2 * _chance_within(differ[bits], t)
                    if (used + t + 1) not in grown or cost + more < grown[used + t + 1][0]:
                        grown[used + t + 1] = (cost + more, [*chosen, t])
            table = grown
        cost, chosen = table[distance + 1]
        if best is None or cost < best[0]:
            best = cost, [(bits, t) for bits, t in zip(made, chosen) if t >= 0]
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_pairs(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """``u, v``: the ids of every two fingerprints (rows ``fp, id``) within ``distance`` bits."""
    probes = plan_probes(*_bit_statistics(distinct), distance)
    keys = [F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(bits))).alias("key"))
            for k, (bits, _) in enumerate(probes)]
    near = [F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(bits))).bitwiseXOR(F.lit(_signed(flip))).alias("key"))
            for k, (bits, t) in enumerate(probes) for size in range(t + 1) for flip in combinations(bits, size)]
    known = distinct.select("fp", "id", F.inline(F.array(*keys)))
    asked = distinct.select(F.col("fp").alias("fp2"), F.col("id").alias("id2"), F.inline(F.array(*near)))
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= distance
    return (known.join(asked, ["part", "key"]).where((F.col("fp") < F.col("fp2")) & close)
            .select(F.col("id").alias("u"), F.col("id2").alias("v")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits), ``component_id`` for every row of ``docs``."""
    return _grouped(docs, F.monotonically_increasing_id(), id_col, text_col, shingle_words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, row_key: Column, id_col: str, text_col: str, shingle_words: int, distance: int) -> DataFrame:
    """``row, doc_id, fp`` for every row, and as ``first`` the row of its component with the smallest id."""
    marked = staged(fingerprints(docs, row_key, id_col, text_col, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    distinct = staged(marked.groupBy("fp").agg(first, F.count(F.lit(1)).alias("copies")), "distinct-fingerprints")
    # ids can repeat or be missing, so the links are between the fingerprints themselves
    pairs = near_pairs(distinct.select("fp", F.col("fp").alias("id")), distance)
    linked = component_labels(distinct.select(F.col("fp").alias("name")), pairs).withColumnRenamed("name", "fp")
    firsts = distinct.join(linked, "fp").groupBy("group_name").agg(F.min("first").alias("first"))
    groups = staged(linked.join(firsts, "group_name").select("fp", "first").join(distinct.select("fp", "copies"), "fp"), "fingerprint-groups")
    return join_groups(marked, groups, ["fp"], "copies")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, of equal ids the first."""
    rows, key = with_row_keys(docs)
    grouped = _grouped(rows, F.col(key), id_col, text_col, shingle_words, distance)
    return with_ids(rows, key, grouped.where(F.col("row") != F.col("first.row")).select("row"), keep=False).drop(key)
